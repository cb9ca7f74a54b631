"""Compute exact token counts in one narrow stage with a two-tier pre-token lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. The second is a
per-worker cache that falls back to the tokenizer on a miss. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import FingerprintTable, segment_sums
from creditloom.llm.texts import as_bytes, hash_strings, slice_batches, make_text_udf
from creditloom.llm.tokenization import MAX_CACHED_BYTES, TokenizerFile, worker_cache
from creditloom.llm.workers import ship_package

TABLE_ENTRIES = 2**17
WARM_UP_TASKS = 8
WARM_UP_SLICES = 2


def build_token_count_table(
    docs: DataFrame, tokenizer: Broadcast, max_entries: int = TABLE_ENTRIES
) -> FingerprintTable:
    """Build a token count lookup for up to ``max_entries`` of the most frequent pre-tokens in a sample of ``docs``.

    ``WARM_UP_TASKS`` tasks spread across the input each read ``WARM_UP_SLICES`` slices and emit at most
    ``max_entries`` rows. The sample only affects the hit rate, never the counts. Each table slot takes nine bytes.
    """

    def warm_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(tokenizer.value, len)
        freqs = Counter()
        for batch in islice(slice_batches(batches), WARM_UP_SLICES):
            pieces = cache.encoder.cut(batch["text"])
            freqs.update(
                dict(
                    zip(as_bytes(pieces.vocabulary), np.bincount(pieces.codes).tolist())
                )
            )
        frequent = [
            piece
            for piece, n in freqs.most_common(max_entries)
            if n > 1 and len(piece) <= MAX_CACHED_BYTES
        ]
        columns = (
            hash_strings(frequent).view(np.int64),
            cache.look_up(frequent),
            [freqs[piece] for piece in frequent],
        )
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns],
            ["key", "length", "uses"],
        )

    stats = (
        docs.select("text")
        .coalesce(WARM_UP_TASKS)
        .mapInArrow(warm_up, "key bigint, length bigint, uses bigint")
    )
    candidates = stats.filter(F.col("length").between(1, 255)).toArrow()
    ranked = (
        candidates.group_by("key")
        .aggregate([("uses", "sum"), ("length", "min")])
        .sort_by([("uses_sum", "descending")])
    )
    keys, lengths = (
        ranked[name].to_numpy()[:max_entries] for name in ("key", "length_min")
    )
    return FingerprintTable(keys.view(np.uint64), lengths.astype(np.uint8))


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add ``n_tokens`` (the token count of ``text``, excluding BOS/EOS tokens) and ``n_bytes`` (its UTF-8 size).

    Both are 0 for null or empty text, and long texts are not truncated. Each row is counted
    independently, including duplicates. Existing columns with either name are overwritten, and all
    others are preserved. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(TokenizerFile.read(tokenizer_path))
    lookup_table = sc.broadcast(build_token_count_table(docs, tokenizer, table_entries))

    def count_tokens(texts: pa.Array) -> pa.Array:
        cache = worker_cache(tokenizer.value, len)
        pieces = cache.encoder.cut(texts)
        distinct_pieces = as_bytes(pieces.vocabulary)
        lengths = lookup_table.value.look_up(hash_strings(distinct_pieces))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = cache.look_up([distinct_pieces[i] for i in misses.tolist()])
        return pa.array(segment_sums(lengths[pieces.codes], pieces.offsets))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": make_text_udf(count_tokens, "bigint")("text")}
    )
