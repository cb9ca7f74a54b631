"""Fit a hierarchical Pitman-Yor language model to a full corpus with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant for the words that follow it. These
restaurants share one parent, the root, where each of their tables is a customer. The root's base
distribution is uniform over the vocabulary plus one entry for unknown words.

The model grows with the corpus, so it stays distributed. Dishes are hash-partitioned by (context, word)
pair, which spreads even the most frequent context across all shards. Each shard also holds the root dishes
and restaurant totals for a subset of words. In each sweep, the pair side reseats its customers using the
previous sweep's totals and emits table count deltas. The word side adds and removes root customers to
match, reseats the root, and sends back the updated totals.

A shard's active vocabulary (flagged by ``on_menu``) consists of the words in its repeated pairs. It never
changes, so word keys are sent once, and later messages carry only values in the same order. Each side's
state passes through its own shuffle only.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    invert_permutation,
    lengths_to_offsets,
    run_offsets,
    mix_hash64,
    segment_sums,
)
from creditloom.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    RecordCodec,
    Records,
    blocks_to_columns,
    get_shard_local_keys,
    get_shard_ids,
    take,
)
from creditloom.llm.chunks import Chunk, common_words, read_chunks
from creditloom.llm.routing import FAN_OUT, Route, exchange
from creditloom.llm.samples import SEED
from creditloom.llm.seating import (
    LevelParameters,
    Seating,
    restaurant_log_likelihoods,
    sample_level_parameters,
    table_log_likelihoods,
)
from creditloom.sources.storage import (
    Store,
    materialize,
    shuffle_cleanup,
    working_tables,
)
from creditloom.sources.tables import literal_table

BURN_IN_SWEEPS = 2
NUM_SAMPLES = 3
SHARD_TOKENS = 1_500_000
# The largest shuffles run in this many passes, so only one pass's shuffle data is on disk at a time.
NUM_PASSES = 2
PAIR_KEY_BITS = 48

# ``customers`` and ``tables`` are a word's counts in the root; ``own_tables`` counts tables in its context restaurant.
_SEATING_FIELDS = "customers tables own_tables"
PAIR_KEYS = RecordCodec("pair keys", numbers="key")
# Stored in key order. Every pair has at least one table; ``extra_tables`` counts the additional ones per sample.
PAIR_MODEL = RecordCodec(
    "pair model", numbers="count", vectors="extra_tables", width=NUM_SAMPLES
)
WORD_MODEL = RecordCodec(
    "word model", "word", "count", vectors=_SEATING_FIELDS, width=NUM_SAMPLES
)

_COUNTS = RecordCodec("counts", "context word", "count")
# Pairs with both words in ``common_words`` are encoded by rank, which is much more compact than by fingerprint.
_COMMON_COUNTS = RecordCodec("common counts", numbers="context word count")
_PAIRS = RecordCodec("pairs", numbers="count")
_DISHES = RecordCodec(
    "dishes", numbers="context word tables", vectors="extra_tables", width=NUM_SAMPLES
)
_TABLES = RecordCodec("tables", numbers="size")
_VOCABULARY = RecordCodec("vocabulary", "word")
_WORDS = RecordCodec("words", numbers=f"count {_SEATING_FIELDS}")
# Positions of each sender's active words in a word shard's vocabulary, ordered by sender.
_WORD_POSITIONS = RecordCodec("menus", numbers="position")
_ROOT_TABLES = RecordCodec("root tables", numbers="size")
_HISTORY = RecordCodec("history", vectors=_SEATING_FIELDS, width=NUM_SAMPLES)
_INITIAL_TOTALS = RecordCodec(
    "first totals", "word", "count customers own_tables on_menu"
)
_DELTAS = RecordCodec("changes", numbers="customers own_tables")
_TOTALS = RecordCodec("totals", numbers=_SEATING_FIELDS)
_STATS_KIND = "figures"


class Parameters(NamedTuple):
    """Global state at one step of the Markov chain: the parameters of both levels and the root totals."""

    contexts: LevelParameters
    root: LevelParameters
    words: int
    root_customers: int
    root_tables: int

    def root_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return self.root.predict(
            customers,
            tables,
            self.root_customers,
            self.root_tables,
            1 / (self.words + 1),
        )


class LanguageModel(NamedTuple):
    """A fitted model: materialized ``blocks``, shard count, training token count and per-sample parameters."""

    blocks: DataFrame
    shards: int
    tokens: int
    samples: list[Parameters]


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each (context, word) pair, also used as its shard key."""
    return mix_hash64(mix_hash64(contexts) + words)


def map_chunks_to_blocks(
    chunks: DataFrame, build_blocks: Callable[[Chunk], Iterator[Block]]
) -> DataFrame:
    """Apply ``build_blocks`` to each chunk and return the blocks as a DataFrame."""
    return chunks.mapInArrow(
        lambda batches: (
            pa.record_batch(blocks_to_columns(build_blocks(chunk)))
            for chunk in read_chunks(batches)
        ),
        BLOCK_SCHEMA,
    )


def _filter_by_kind(blocks: DataFrame, *kinds: RecordCodec) -> DataFrame:
    return blocks.filter(F.col("kind").isin([kind.name for kind in kinds]))


def partition_by_word(
    kind: RecordCodec, records: Records, sender: int, route: Route
) -> Iterator[Block]:
    """Partition records into shards by ``word``. The records must already be sorted by ``word``."""
    return kind.deal(
        get_shard_ids(records["word"], route.receivers), sender, records, route.spans[0]
    )


def _ranks(words: np.ndarray, common_vocab: np.ndarray) -> np.ndarray:
    """Return each word's index in ``common_vocab``, or -1. Arrow's ``index_in`` uses several times more memory."""
    order = np.argsort(common_vocab)
    ranks = order.take(np.searchsorted(common_vocab[order], words), mode="clip")
    return np.where(common_vocab[ranks] == words, ranks, -1)


def _count_pairs(
    route: Route, common_vocab: Broadcast, part: int, chunk: Chunk
) -> Iterator[Block]:
    num_shards = route.receivers
    ranks = _ranks(chunk.vocabulary, common_vocab.value)
    codes = np.sort(
        (chunk.contexts << 32 | chunk.codes)[np.repeat(~chunk.held_out, chunk.lengths)]
    )
    runs = run_offsets(codes)
    codes = codes[runs[:-1]]
    shard_ids = get_shard_ids(
        hash_pairs(chunk.vocabulary[codes >> 32], chunk.vocabulary[codes & 2**32 - 1]),
        num_shards,
    )
    order = np.argsort(shard_ids, kind="stable")
    order = order[
        slice(
            *np.searchsorted(
                shard_ids[order],
                [num_shards * i // NUM_PASSES for i in (part, part + 1)],
            )
        )
    ]
    codes = codes[order]
    counts = np.diff(runs)[order]
    shard_ids = shard_ids[order]
    contexts, words = codes >> 32, codes & 2**32 - 1
    is_common = (ranks[contexts] >= 0) & (ranks[words] >= 0)
    for kind, word_keys, mask in (
        (_COMMON_COUNTS, ranks, is_common),
        (_COUNTS, chunk.vocabulary, ~is_common),
    ):
        pairs = {
            "context": word_keys[contexts[mask]],
            "word": word_keys[words[mask]],
            "count": counts[mask],
        }
        yield from kind.deal(shard_ids[mask], chunk.number, pairs, route.spans[0])


def _gather_pair_counts(common_vocab: np.ndarray, rows: pa.RecordBatch) -> Records:
    """Gather a shard's counts from ``_count_pairs``, converting common-word ranks back to fingerprints."""
    common_pairs = _COMMON_COUNTS.gather(rows)
    common_pairs["context"], common_pairs["word"] = (
        common_vocab[common_pairs["context"]],
        common_vocab[common_pairs["word"]],
    )
    return {
        name: np.concatenate([column, common_pairs.pop(name)])
        for name, column in _COUNTS.gather(rows).items()
    }


def _dictionary_encode_pairs(pairs: Records) -> tuple[np.ndarray, Records]:
    """Return the sorted vocabulary of ``pairs`` and the pairs encoded as indices into it."""
    encoded = pa.array(
        np.concatenate([pairs["context"], pairs["word"]])
    ).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy())
    contexts, words = (
        invert_permutation(order).take(encoded.indices.to_numpy()).reshape(2, -1)
    )
    return encoded.dictionary.to_numpy()[order], {"context": contexts, "word": words}


def _sum_by_index(
    indices: np.ndarray, weights: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, weights, size).astype(np.int64)


def _count_tables_by_word(
    num_words: int, dishes: Records, tables: np.ndarray | None
) -> Records:
    """Count the tables serving each word and those in its context restaurant. ``tables=None`` means one per dish."""
    customers, own_tables = (
        _sum_by_index(dishes[field], tables, num_words) for field in ("word", "context")
    )
    return {"customers": customers, "own_tables": own_tables}


def _init_context_shard(
    route: Route, common_vocab: Broadcast, shard: int, rows: pa.RecordBatch
) -> Iterator[Block]:
    """Aggregate pair counts and start each pair with one table. Only repeated pairs can have any other seating."""
    pairs = _gather_pair_counts(common_vocab.value, rows)
    num_shards = route.receivers
    hashes = hash_pairs(pairs["context"], pairs["word"])
    order = np.argsort(hashes)
    hashes = hashes[order]
    runs = run_offsets(hashes)
    counts = segment_sums(pairs.pop("count")[order], runs)
    pairs = take(pairs, order[runs[:-1]])
    yield PAIR_KEYS.block(
        shard,
        shard,
        {"key": get_shard_local_keys(hashes[runs[:-1]], num_shards, PAIR_KEY_BITS)},
    )
    yield _PAIRS.block(shard, shard, {"count": counts})

    words, dishes = _dictionary_encode_pairs(pairs)
    totals = {
        "word": words,
        **_count_tables_by_word(len(words), dishes, None),
        "count": _sum_by_index(dishes["word"], counts, len(words)),
    }
    repeated = np.flatnonzero(counts > 1)
    dishes, is_active = take(dishes, repeated), np.zeros(len(words), np.int8)
    is_active[dishes["context"]] = is_active[dishes["word"]] = 1
    yield from partition_by_word(
        _INITIAL_TOTALS, {**totals, "on_menu": is_active}, shard, route
    )

    active_indices = lengths_to_offsets(is_active)
    dishes = {field: active_indices[positions] for field, positions in dishes.items()}
    yield _DISHES.block(
        shard,
        shard,
        {**_DISHES.zeros(len(repeated)), **dishes, "tables": np.ones_like(repeated)},
    )
    yield _TABLES.block(shard, shard, {"size": counts[repeated]})


def _build_stats_block(
    shard: int, totals: Sequence[int], contexts: np.ndarray, root: np.ndarray
) -> Block:
    """Pack a shard's partial root ``totals`` and both levels' log-likelihoods, to be summed for ``_sample_parameters``."""
    return Block(
        shard,
        shard,
        _STATS_KIND,
        figures=np.concatenate([totals, contexts, root], axis=None),
    )


def _publish_root(
    route: Route,
    shard: int,
    senders: np.ndarray,
    word_positions: np.ndarray,
    words: Records,
    sizes: np.ndarray,
) -> Iterator[Block]:
    """Emit the word-side state, the totals for each sender's active words, and this shard's statistics."""
    yield _WORDS.block(shard, shard, words)
    yield _ROOT_TABLES.block(shard, shard, {"size": sizes})
    yield _WORD_POSITIONS.block(shard, shard, {"position": word_positions})
    yield from _TOTALS.deal(senders, shard, take(words, word_positions), route.spans[0])

    totals = [len(words["count"]), words["customers"].sum(), words["tables"].sum()]
    yield _build_stats_block(
        shard,
        totals,
        restaurant_log_likelihoods(words["count"], words["own_tables"]),
        table_log_likelihoods(sizes),
    )


def _init_root_shard(route: Route, shard: int, rows: pa.RecordBatch) -> Iterator[Block]:
    senders, partial_totals = _INITIAL_TOTALS.receive(rows)
    is_active = partial_totals.pop("on_menu") > 0
    senders = senders[is_active]
    vocabulary, positions = np.unique(partial_totals.pop("word"), return_inverse=True)
    totals = {
        name: _sum_by_index(positions, values, len(vocabulary))
        for name, values in partial_totals.items()
    }
    words = {"tables": np.ones(len(vocabulary), np.int64), **totals}
    yield _VOCABULARY.block(shard, shard, {"word": vocabulary})
    yield from _publish_root(
        route, shard, senders, positions[is_active], words, words["customers"]
    )


class _SamplerState(NamedTuple):
    """The latest materialized blocks of the pair side and the word side."""

    pair_side: DataFrame
    word_side: DataFrame


class _GibbsSweep(NamedTuple):
    """One Gibbs sweep. ``sample`` is the index its result is saved under, and is negative during burn-in."""

    route: Route
    parameters: Parameters
    sample: int
    seed: tuple[int, ...]

    def reseat_contexts(self, shard: int, rows: pa.RecordBatch) -> Iterator[Block]:
        dishes, (word_shard_ids, totals), level = (
            _DISHES.gather(rows),
            _TOTALS.receive(rows),
            self.parameters.contexts,
        )
        parent_probs = self.parameters.root_probability(
            totals["customers"], totals["tables"]
        )[dishes["word"]]
        new_table_weights = level.opening(
            totals["own_tables"][dishes["context"]], parent_probs
        )
        seating = Seating(dishes["tables"], _TABLES.gather(rows)["size"])
        seating.sweep(
            new_table_weights,
            level.discount,
            np.random.default_rng([*self.seed, shard, 0]),
        )

        deltas = _count_tables_by_word(
            len(word_shard_ids), dishes, seating.tables - dishes["tables"]
        )
        yield from _DELTAS.deal(word_shard_ids, shard, deltas, self.route.spans[0])
        dishes["tables"] = seating.tables
        if self.sample >= 0:
            dishes["extra_tables"][self.sample] = seating.tables - 1
        yield _DISHES.block(shard, shard, dishes)
        yield _TABLES.block(shard, shard, {"size": seating.sizes})
        log_likelihoods = table_log_likelihoods(seating.sizes)
        yield _build_stats_block(
            shard, [0, 0, 0], log_likelihoods, np.zeros_like(log_likelihoods)
        )

    def reseat_root(self, shard: int, rows: pa.RecordBatch) -> Iterator[Block]:
        words, (senders, deltas), level = (
            _WORDS.gather(rows),
            _DELTAS.receive(rows),
            self.parameters.root,
        )
        positions = _WORD_POSITIONS.gather(rows)["position"]
        customer_deltas = _sum_by_index(
            positions, deltas["customers"], len(words["count"])
        )
        new_table_weight = level.opening(
            self.parameters.root_tables, 1 / (self.parameters.words + 1)
        )
        seating = Seating(words["tables"], _ROOT_TABLES.gather(rows)["size"])
        rng = np.random.default_rng([*self.seed, shard, 1])
        seating.remove(np.maximum(-customer_deltas, 0), rng)
        seating.add(
            np.maximum(customer_deltas, 0), new_table_weight, level.discount, rng
        )
        seating.sweep(new_table_weight, level.discount, rng)
        words["customers"], words["tables"] = seating.customers(), seating.tables
        words["own_tables"] += _sum_by_index(
            positions, deltas["own_tables"], len(customer_deltas)
        )
        yield from _publish_root(
            self.route, shard, senders, positions, words, seating.sizes
        )

        if self.sample >= 0:
            history = (
                _HISTORY.gather(rows)
                if self.sample
                else _HISTORY.zeros(len(customer_deltas))
            )
            for name, by_sample in history.items():
                by_sample[self.sample] = words[name]
            yield _HISTORY.block(shard, shard, history)

    def run(self, state: _SamplerState, store: Store) -> _SamplerState:
        route = self.route
        num_shards = self.route.receivers
        totals = route.relay(_filter_by_kind(state.word_side, _TOTALS), _TOTALS)
        context_blocks = _filter_by_kind(state.pair_side, _DISHES, _TABLES)
        pair_side = store(
            exchange(context_blocks.union(totals), self.reseat_contexts, num_shards)
        )
        deltas = route.relay(_filter_by_kind(pair_side, _DELTAS), _DELTAS)
        root_blocks = _filter_by_kind(
            state.word_side, _WORDS, _ROOT_TABLES, _WORD_POSITIONS, _HISTORY
        )
        return _SamplerState(
            pair_side,
            store(exchange(root_blocks.union(deltas), self.reseat_root, num_shards)),
        )


def _finalize_model_shard(shard: int, rows: pa.RecordBatch) -> Iterator[Block]:
    counts, dishes, words, history = (
        kind.gather(rows) for kind in (_PAIRS, _DISHES, _WORDS, _HISTORY)
    )
    pairs = {**PAIR_MODEL.zeros(len(counts["count"])), **counts}
    pairs["extra_tables"][:, np.flatnonzero(counts["count"] > 1)] = dishes[
        "extra_tables"
    ]
    yield PAIR_MODEL.block(shard, shard, pairs)
    yield WORD_MODEL.block(
        shard, shard, {**_VOCABULARY.gather(rows), **words, **history}
    )


def _aggregate_stats(blocks: DataFrame) -> np.ndarray:
    stats_df = (
        blocks.filter(F.col("kind") == _STATS_KIND)
        .select(F.posexplode("figures"))
        .groupBy("pos")
        .sum("col")
    )
    return np.array([total for _, total in sorted(stats_df.collect())])


def _sample_parameters(figures: np.ndarray, rng: np.random.Generator) -> Parameters:
    num_words, customers, tables = figures[:3].astype(np.int64).tolist()
    context_loglik, root_loglik = figures[3:].reshape(2, -1)
    root_loglik = (
        root_loglik
        + restaurant_log_likelihoods(np.array([customers]), np.array([tables])).ravel()
    )
    return Parameters(
        sample_level_parameters(context_loglik, rng),
        sample_level_parameters(root_loglik, rng),
        num_words,
        customers,
        tables,
    )


def fit_language_model(
    chunks: DataFrame,
    burn_in: int = BURN_IN_SWEEPS,
    shard_tokens: int = SHARD_TOKENS,
    seed: int = SEED,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Fit the model on all documents from ``chunk_corpus`` that are not held out, without pruning words or pairs.

    Runs ``burn_in`` sweeps, then saves the seatings of ``NUM_SAMPLES`` more. Discount and strength parameters
    are sampled along with them. Each sweep is materialized and replaces the previous one. With no training
    tokens, the model contains only the unknown word. ``fan_out`` (see ``Route``) does not affect the result.
    """
    spark = chunks.sparkSession
    num_tokens = chunks.agg(F.sum("training_tokens")).first()[0] or 0
    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    route = Route(num_shards, fan_out)
    if not num_tokens:
        return LanguageModel(
            literal_table(spark, [], BLOCK_SCHEMA),
            1,
            0,
            [Parameters(LevelParameters(), LevelParameters(), 0, 0, 0)] * NUM_SAMPLES,
        )

    common_vocab = spark.sparkContext.broadcast(common_words(chunks))

    def init_contexts(part: int) -> DataFrame:
        counts = map_chunks_to_blocks(
            chunks, partial(_count_pairs, route, common_vocab, part)
        )
        return exchange(
            route.relay(counts, _COUNTS, _COMMON_COUNTS),
            partial(_init_context_shard, route, common_vocab),
            num_shards,
        )

    with shuffle_cleanup(spark), working_tables(
        spark
    ) as store, ExitStack() as cleanup_stack:
        store_temp = cleanup_stack.enter_context(working_tables(spark))
        initial_blocks = reduce(
            DataFrame.union,
            (store_temp(init_contexts(part)) for part in range(NUM_PASSES)),
        )
        partial_totals = route.relay(
            _filter_by_kind(initial_blocks, _INITIAL_TOTALS), _INITIAL_TOTALS
        )
        root_blocks = store(
            exchange(partial_totals, partial(_init_root_shard, route), num_shards)
        )
        pair_blocks = store(
            _filter_by_kind(initial_blocks, PAIR_KEYS, _PAIRS, _DISHES, _TABLES)
        )
        state = _SamplerState(pair_blocks, root_blocks)
        cleanup_stack.close()

        # Start from the default parameters, because the initial seating (one table per dish) is uninformative.
        rng = np.random.default_rng(seed)
        chain = [
            _sample_parameters(_aggregate_stats(root_blocks), rng)._replace(
                contexts=LevelParameters(), root=LevelParameters()
            )
        ]
        for iteration in range(burn_in + NUM_SAMPLES):
            sweep = _GibbsSweep(
                route, chain[-1], iteration - burn_in, (seed, iteration)
            )
            with cleanup_stack.pop_all():
                state = sweep.run(
                    state, cleanup_stack.enter_context(working_tables(spark))
                )
            chain.append(
                _sample_parameters(
                    _aggregate_stats(state.pair_side.union(state.word_side)), rng
                )
            )
        static_blocks = _filter_by_kind(pair_blocks, _PAIRS).union(
            _filter_by_kind(root_blocks, _VOCABULARY)
        )
        sampled_blocks = _filter_by_kind(state.pair_side, _DISHES).union(
            _filter_by_kind(state.word_side, _WORDS, _HISTORY)
        )
        model_blocks = exchange(
            static_blocks.union(sampled_blocks), _finalize_model_shard, num_shards
        ).union(_filter_by_kind(pair_blocks, PAIR_KEYS))
        return LanguageModel(
            materialize(model_blocks), num_shards, num_tokens, chain[-NUM_SAMPLES:]
        )
