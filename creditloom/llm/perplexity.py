"""Score documents with a Pitman-Yor language model that is too large for a single machine.

Each chunk looks up its distinct words and bigrams in the model's shards and scores its documents from the
responses. Even the most frequent bigram is requested only once per chunk, which avoids hot keys.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    distinct,
    invert_permutation,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from creditloom.llm.blocks import (
    Block,
    RecordCodec,
    Records,
    get_shard_local_keys,
    get_shard_ids,
    take,
)
from creditloom.llm.chunks import Chunk, read_chunks
from creditloom.llm.groups import map_groups
from creditloom.llm.pitman_yor import (
    PAIR_KEY_BITS,
    PAIR_KEYS,
    PAIR_MODEL,
    NUM_PASSES,
    NUM_SAMPLES,
    WORD_MODEL,
    LanguageModel,
    Parameters,
    map_chunks_to_blocks,
    hash_pairs,
    partition_by_word,
)
from creditloom.llm.routing import FAN_OUT, Route, exchange
from creditloom.sources.storage import materialize, shuffle_cleanup

MAX_CHUNKS_PER_SHARD = 4

_WORD_REQUESTS = RecordCodec("word questions", "word")
_WORD_RESPONSES = RecordCodec(
    "word answers",
    numbers="count",
    vectors="customers tables own_tables",
    width=NUM_SAMPLES,
)
_PAIR_REQUESTS = RecordCodec("pair questions", numbers="key")
_PAIR_RESPONSES = RecordCodec(
    "pair answers", numbers="count", vectors="extra_tables", width=NUM_SAMPLES
)
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _hash_token_pairs(chunk: Chunk) -> np.ndarray:
    words = chunk.vocabulary[chunk.codes]
    return hash_pairs(np.roll(words, 1), words)


def _build_lookup_requests(route: Route, chunk: Chunk) -> Iterator[Block]:
    yield from partition_by_word(
        _WORD_REQUESTS, {"word": np.sort(chunk.vocabulary)}, chunk.number, route
    )
    pairs = distinct(_hash_token_pairs(chunk))
    keys = get_shard_local_keys(pairs, route.receivers, PAIR_KEY_BITS)
    yield from _PAIR_REQUESTS.deal(
        get_shard_ids(pairs, route.receivers),
        chunk.number,
        {"key": keys},
        route.spans[0],
    )


def _read_model_records(rows: pa.RecordBatch, *codecs: RecordCodec) -> Records:
    """Decode a shard's blocks for the given ``codecs`` into columns, appending an all-zero sentinel record."""
    parts = (
        codec.unpack(
            *(block.content for block in codec.unopened(rows)),
            codec.pack(codec.zeros(1)),
        )
        for codec in codecs
    )
    return {name: column for part in parts for name, column in part.items()}


def _build_lookup_responses(
    response_route: Route, shard: int, rows: pa.RecordBatch
) -> Iterator[Block]:
    """Yield the model's statistics in request order, with zeros for missing keys."""
    for request_codec, model_codecs, response_codec, key_col in (
        (_WORD_REQUESTS, [WORD_MODEL], _WORD_RESPONSES, "word"),
        (_PAIR_REQUESTS, [PAIR_KEYS, PAIR_MODEL], _PAIR_RESPONSES, "key"),
    ):
        model_records = _read_model_records(rows, *model_codecs)
        keys = model_records.pop(key_col)
        senders, requests = request_codec.receive(rows)
        positions = np.searchsorted(keys[:-1], requests[key_col])
        responses = take(
            model_records, np.where(keys[positions] == requests[key_col], positions, -1)
        )
        yield from response_codec.deal(
            senders, shard, responses, response_route.spans[0]
        )


def _score_chunk(
    num_shards: int, tokens: int, samples: Sequence[Parameters], rows: pa.RecordBatch
) -> dict:
    (chunk,) = read_chunks([rows.filter(rows["chunk"].is_valid())])
    hashes = _hash_token_pairs(chunk)
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    context, word = (codes[order[runs[:-1]]] for codes in (chunk.contexts, chunk.codes))
    (_, words), (_, pairs) = _WORD_RESPONSES.receive(rows), _PAIR_RESPONSES.receive(
        rows
    )
    words = take(words, invert_permutation(np.argsort(chunk.vocabulary)))

    # Every token has one successor, so a word's count is also its context's Chinese restaurant process customer count.
    counts = words["count"]
    probabilities = np.zeros(len(word))
    context_counts = counts[context]
    is_observed = pairs["count"] > 0
    for sample, parameters in enumerate(samples):
        parent_prob = parameters.root_probability(
            words["customers"][sample], words["tables"][sample]
        )[word]
        tables = is_observed + pairs["extra_tables"][sample]
        context_tables = words["own_tables"][sample][context]
        probabilities += parameters.contexts.predict(
            pairs["count"], tables, context_counts, context_tables, parent_prob
        )
    log_probs = np.empty(len(order))
    offsets = lengths_to_offsets(chunk.lengths)
    log_probs[order] = np.repeat(np.log10(probabilities / len(samples)), np.diff(runs))
    unigram_log_probs = np.log10((counts + 1) / (tokens + samples[0].words + 1))
    return {
        "doc_id": chunk.doc_ids,
        "held_out": chunk.held_out,
        "n_tokens": chunk.lengths,
        "n_known": segment_sums((counts > 0)[chunk.codes], offsets),
        "base_score": np.add.reduceat(unigram_log_probs[chunk.codes], offsets[:-1]),
        "score": np.add.reduceat(log_probs, offsets[:-1]),
    }


def score_documents(
    model: LanguageModel,
    chunks: DataFrame,
    passes: int = NUM_PASSES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row of scores per document in the ``chunk_corpus`` output, which need not be the training corpus.

    - ``score`` is the log10 probability of the text. Each token's probability is the mean over the samples.
    - ``perplexity`` is ``10 ** (-score / n_tokens)``.
    - ``base_score`` is the score of a baseline unigram model with add-one smoothing.
    - ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.

    Chunks are processed in at least ``passes`` passes to limit the shuffle files on disk at any one time. More
    passes are used if the corpus is much larger than the training corpus, so requests per shard stay bounded.
    """
    num_chunks = chunks.count()
    passes = max(passes, math.ceil(num_chunks / (MAX_CHUNKS_PER_SHARD * model.shards)))
    request_route = Route(model.shards, fan_out)
    response_route = Route(math.ceil(num_chunks / passes), fan_out)
    score_fn = partial(_score_chunk, model.shards, model.tokens, model.samples)

    def score_pass(pass_idx: int) -> DataFrame:
        pass_chunks = chunks.filter(F.col("chunk") % passes == pass_idx).withColumn(
            "chunk", F.expr(f"chunk div {passes}")
        )
        requests = request_route.relay(
            map_chunks_to_blocks(
                pass_chunks, partial(_build_lookup_requests, request_route)
            ),
            _WORD_REQUESTS,
            _PAIR_REQUESTS,
        )
        responses = exchange(
            requests.union(model.blocks),
            partial(_build_lookup_responses, response_route),
            model.shards,
        )
        routed_responses = response_route.relay(
            responses, _WORD_RESPONSES, _PAIR_RESPONSES
        )
        scoring_input = routed_responses.unionByName(
            pass_chunks.withColumn("receiver", F.col("chunk")), allowMissingColumns=True
        )
        return materialize(
            map_groups(
                scoring_input,
                "receiver",
                score_fn,
                _SCORE_SCHEMA,
                response_route.receivers,
            )
        )

    with shuffle_cleanup(chunks.sparkSession):
        scores = reduce(DataFrame.union, map(score_pass, range(passes)))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
