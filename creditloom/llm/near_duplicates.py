"""Group near-duplicate documents using b-bit MinHash, verifying every edge against the full shingle sets.

1. Documents with identical shingle sets are collapsed into one entry, so exact duplicates need no comparisons.
2. Entries that share an LSH band key are candidates. Full shingle sets are recomputed only for candidates.
3. Each candidate is assigned to a tile: a bounded subset of its largest bucket. Within a tile, signatures
   select the pairs to verify, and pairs that are already connected are skipped. This connects most
   of a group in time proportional to its size.
4. The remaining pairs share a bucket but belong to different tiles and components. Their signatures are
   compared in blocks, and the shingle sets of likely matches are co-located once per pair of tiles.

Buckets are never capped, no task holds more than two tiles or blocks, and pairs are never materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from creditloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from creditloom.llm.components import connected_components
from creditloom.llm.groups import map_groups
from creditloom.llm.minhash import MinHash
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.samples import SEED, sampling_hash
from creditloom.llm.shingles import shingle_sets
from creditloom.llm.texts import as_bytes, slice_batches
from creditloom.llm.workers import ship_package
from creditloom.scale import broadcast_if_small, has_hot_key, find_hot_keys, skew_join
from creditloom.sources.storage import Store, materialize, working_tables

TILE_DOCUMENTS = 512
# Documents with more shingles than this count as multiple documents when sizing tiles.
DOCUMENT_SHINGLES = 2048

# Sketching uses about 20 times as much memory as the input text.
_SLICE_BYTES = 2**20
_ID_ROW_BYTES = 64
# Sampling 1 in N entries is enough to detect buckets that would overload a shuffle partition.
_HOT_BUCKET_SPACING = 64
_SKETCH_SCHEMA = (
    "id bigint, size bigint, set_key binary, signature binary, bands array<bigint>"
)
_SHINGLE_SET_SCHEMA = "id bigint, tile bigint, second_tile bigint, size bigint, signature binary, shingles array<bigint>"


def _compute_sketches(docs: DataFrame, minhash: MinHash, with_sets: bool) -> DataFrame:
    """Compute MinHash signatures plus set and band keys, or plus shingle sets and tiles if ``with_sets`` is true."""
    passthrough_cols = ["id", "tile", "second_tile"] if with_sets else ["id"]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], minhash.width)
            signatures, bands = minhash.sketch(sets)
            base_columns = {
                **{name: batch[name] for name in passthrough_cols},
                "size": np.diff(sets.offsets),
            }
            signature = [planes.tobytes() for planes in signatures]
            if with_sets:
                shingles = pa.ListArray.from_arrays(
                    sets.offsets, sets.hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {**base_columns, "signature": signature, "shingles": shingles}
                )
            else:
                set_keys = [xxh3_128_digest(hashes) for hashes in sets.each()]
                band_keys = pa.ListArray.from_arrays(
                    minhash.bands * np.arange(len(batch) + 1), bands.ravel()
                )
                yield pa.record_batch(
                    {
                        **base_columns,
                        "set_key": set_keys,
                        "signature": signature,
                        "bands": band_keys,
                    }
                )

    return docs.select(*passthrough_cols, "text").mapInArrow(
        sketch_batches, _SHINGLE_SET_SCHEMA if with_sets else _SKETCH_SCHEMA
    )


def _find_candidate_pairs(minhash: MinHash, rows: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs that differ in ``component`` and ``side`` and pass the size and signature filters."""
    components, sides, sizes = (
        rows[name].to_numpy() for name in ("component", "side", "size")
    )
    signatures = np.frombuffer(
        b"".join(as_bytes(rows["signature"])), np.uint64
    ).reshape(len(rows), minhash.bits, -1)
    is_candidate = (components[:, None] != components) & (sides[:, None] != sides)
    for start in range(0, len(rows), 256):
        block = slice(start, start + 256)
        is_candidate[block] &= minhash.confirms(
            np.minimum(sizes[block, None], sizes), np.maximum(sizes[block, None], sizes)
        )
        is_candidate[block] &= (
            minhash.estimates(signatures[block], signatures) >= minhash.lowest_estimate
        )
    return is_candidate


def _verify_candidate_pairs(minhash: MinHash, rows: pa.RecordBatch) -> dict:
    """Verify candidates by exact Jaccard similarity and link each component to the lowest id it merges with."""
    is_candidate = np.triu(_find_candidate_pairs(minhash, rows))
    sizes = rows["size"].to_numpy()
    old_labels = rows["component"].to_numpy()
    labels = rows["component"].to_numpy().copy()
    shingles = rows["shingles"].flatten().dictionary_encode()
    codes = shingles.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_row = np.zeros(len(shingles.dictionary), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[row] & (labels != labels[row]))
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row[row_codes] = True
        overlaps = segment_sums(
            in_row[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_row[row_codes] = False
        merged_labels = labels[
            [
                row,
                *candidates[
                    minhash.confirms(
                        overlaps, sizes[row] + sizes[candidates] - overlaps
                    )
                ],
            ]
        ]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return {"a": old_labels[old_labels != labels], "b": labels[old_labels != labels]}


def _build_verified_edges(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    rows = candidates.select(
        "meeting", "component", "side", "size", "signature", "shingles"
    )
    return map_groups(
        rows, "meeting", partial(_verify_candidate_pairs, minhash), "a bigint, b bigint"
    )


def _find_partner_blocks(minhash: MinHash, rows: pa.RecordBatch) -> dict:
    """For each row with candidate matches, return the ``side`` values of those matches."""
    rows = rows.sort_by("side")
    sides = rows["side"].to_numpy()
    side_starts = run_offsets(sides)[:-1]
    row_idx, side_idx = np.nonzero(
        np.logical_or.reduceat(
            _find_candidate_pairs(minhash, rows), side_starts, axis=1
        )
    )
    offsets = run_offsets(row_idx)
    ids = rows["id"].to_numpy()[row_idx[offsets[:-1]]]
    return {
        "id": ids,
        "sides": pa.ListArray.from_arrays(offsets, sides[side_starts[side_idx]]),
    }


def _get_bucket_members(entries: DataFrame, store: Store) -> DataFrame:
    """Return ``bucket``, ``id`` and the bucket's total ``load`` for band keys shared by multiple entries.

    Band keys are shuffled once. Rows in hot buckets skip the shuffle and get their totals from a broadcast join.
    Hot buckets are detected from a sample, which does not affect the result.
    """
    sample = entries.filter(sampling_hash(SEED, "set_key") % _HOT_BUCKET_SPACING == 0)
    sample_counts = (
        sample.select(F.explode("bands").alias("bucket")).groupBy("bucket").count()
    )
    hot_keys = find_hot_keys(
        sample_counts.withColumn("count", F.col("count") * _HOT_BUCKET_SPACING),
        "bucket",
    )

    load = F.ceil(F.col("size") / DOCUMENT_SHINGLES).alias("load")
    band_keys = entries.select("id", load, F.explode("bands").alias("bucket"))
    aggs = {"count": F.count("*"), "load": F.sum("load")}
    is_hot = has_hot_key("bucket", hot_keys)
    bucket_window = Window.partitionBy("bucket")
    members = band_keys.filter(~is_hot).withColumns(
        {name: agg.over(bucket_window) for name, agg in aggs.items()}
    )
    if hot_keys:
        hot_totals = (
            band_keys.filter(is_hot)
            .groupBy("bucket")
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
        )
        members = members.unionByName(
            band_keys.filter(is_hot)
            .drop("load")
            .join(F.broadcast(hot_totals), "bucket")
        )
    return store(members.filter(F.col("count") > 1).select("bucket", "id", "load"))


def _assign_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Assign each candidate a ``tile``. A ``second_tile`` from another large bucket connects a group's tiles."""
    ranked = members.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("load", "bucket")), False).alias("buckets")
    )

    def get_tile_id(bucket_info: Column) -> Column:
        salt = F.pmod(
            F.xxhash64("id", bucket_info.bucket),
            F.ceil(bucket_info.load / tile_documents),
        )
        return F.xxhash64(bucket_info.bucket, salt)

    first = F.get("buckets", 0)
    second = F.get("buckets", 1)
    second_tile = F.when(second.load > tile_documents, get_tile_id(second))
    return ranked.select(
        "id", get_tile_id(first).alias("tile"), second_tile.alias("second_tile")
    )


def _plan_remaining_comparisons(
    members: DataFrame,
    states: DataFrame,
    minhash: MinHash,
    block_rows: int,
    store: Store,
) -> DataFrame:
    """Assign candidates to tile pairs so that every remaining candidate pair in a bucket is verified.

    The largest component of a large bucket gets dedicated blocks, which need not be compared with each other.
    """
    member_states = store(members.drop("load").join(states, "id"))
    component_stats = member_states.groupBy("bucket", "component").agg(
        F.count("*").alias("count"),
        F.min("side").alias("low"),
        F.max("side").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("count").alias("count"),
        F.max(F.struct("count", "component")).alias("main"),
        (F.min("low") != F.max("high")).alias("is_spread"),
    )
    pending_buckets = store(
        bucket_stats.filter(F.col("is_spread") & (F.col("count") > F.col("main.count")))
    )

    isolated_count = F.when(F.col("count") > block_rows, F.col("main.count")).otherwise(
        0
    )
    mixed_blocks = F.ceil((F.col("count") - isolated_count) / block_rows)
    main_blocks = F.ceil(isolated_count / block_rows)
    in_main = (isolated_count > 0) & (F.col("component") == F.col("main.component"))
    id_hash = F.xxhash64("id")
    block = F.when(in_main, mixed_blocks + F.pmod(id_hash, main_blocks)).otherwise(
        F.pmod(id_hash, mixed_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0).cast("bigint"),
        mixed_blocks + F.when(in_main, 0).otherwise(main_blocks) - 1,
    )
    pending_members = skew_join(
        member_states,
        pending_buckets,
        "bucket",
        find_hot_keys(pending_buckets, "bucket"),
    )
    cells = pending_members.withColumn("partner", F.explode(partner_blocks)).select(
        *states.columns,
        F.xxhash64(
            "bucket", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("cell")
    )

    cell_matches = map_groups(
        cells,
        "cell",
        partial(_find_partner_blocks, minhash),
        "id bigint, sides array<bigint>",
    )
    target_tiles = cell_matches.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("sides"))).alias("sides")
    )
    comparisons = target_tiles.join(states, "id").select(
        "id", "component", "side", F.explode("sides").alias("other")
    )
    return comparisons.withColumn(
        "meeting", F.xxhash64(F.least("side", "other"), F.greatest("side", "other"))
    ).drop("other")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join a materialized table of ids and numeric columns. Text is shuffled only if it cannot be broadcast."""
    join_key, *value_cols = ids.columns
    return docs.join(
        broadcast_if_small(ids, ids.count() * (_ID_ROW_BYTES + 8 * len(value_cols))),
        join_key,
        how,
    )


def _deduplicate_rows(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling only the text of rows in ``duplicate_ids``."""
    if duplicate_ids.isEmpty():
        return docs
    return _join_on_ids(docs, duplicate_ids, "anti").union(
        _join_on_ids(docs, duplicate_ids, "semi").distinct()
    )


def _find_similarity_edges(
    docs: DataFrame,
    entries: DataFrame,
    minhash: MinHash,
    tile_documents: int,
    store: Store,
) -> DataFrame:
    """Return edges that give ``entries`` the same connected components as the full set of verified pairs."""
    members = _get_bucket_members(entries, store)
    tiles = store(_assign_tiles(members, tile_documents))
    candidates = store(
        _compute_sketches(_join_on_ids(docs, tiles, "inner"), minhash, with_sets=True)
    )

    group_key = F.explode(F.array_compact(F.array("tile", "second_tile"))).alias(
        "meeting"
    )
    within_tiles = candidates.select(
        "*", F.col("id").alias("component"), F.col("id").alias("side"), group_key
    )
    components = connected_components(
        _build_verified_edges(within_tiles, minhash), store
    )

    with_components = candidates.join(components, "id", "left")
    component = F.coalesce("component", "id").alias("component")
    states = store(
        with_components.select(
            "id", component, F.col("tile").alias("side"), "size", "signature"
        )
    )
    across_tiles = store(
        _plan_remaining_comparisons(members, states, minhash, 2 * tile_documents, store)
    )
    pending_candidates = _join_on_ids(
        candidates, store(across_tiles.select("id").distinct()), "semi"
    )
    return _build_verified_edges(
        across_tiles.join(pending_candidates, "id"), minhash
    ).union(components)


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_documents: int = TILE_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component, and ``kept`` is true for that document.

    Text is split on ASCII whitespace, with A-Z lowercased. Null or empty text has no shingles and
    matches nothing. Long text is not truncated. Rows that share a ``doc_id`` are treated as one
    document with the edges of all their texts. A row with a null id matches nothing, has a null
    component and is kept. Other columns are ignored. Empty input gives an empty result.
    ``docs`` is read twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    with working_tables(spark) as store:
        sketches = store(_compute_sketches(docs, minhash, with_sets=False))
        valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
        entries = store(
            valid_sketches.groupBy("set_key", "size").agg(
                F.min("id").alias("id"),
                F.count("*").alias("count"),
                F.first("bands").alias("bands"),
            )
        )
        duplicate_sets = (
            entries.filter(F.col("count") > 1)
            .withColumnRenamed("id", "b")
            .select("set_key", "b", "count")
        )
        exact_matches = skew_join(
            valid_sketches.select("set_key", "id"),
            duplicate_sets,
            "set_key",
            find_hot_keys(duplicate_sets, "set_key"),
        )
        docs = _deduplicate_rows(
            docs,
            store(
                valid_sketches.groupBy("id").count().filter("count > 1").select("id")
            ),
        )
        edges = _find_similarity_edges(
            docs, entries, minhash, tile_documents, store
        ).union(exact_matches.select("id", "b"))
        groups = skew_join(
            sketches, connected_components(edges, store), "id", how="left"
        ).select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return materialize(groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the full rows marked ``kept`` by ``find_near_duplicate_groups``, deduplicated by id and text."""
    doc_status = (
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .dropna()
    )
    duplicates = materialize(doc_status.filter(~F.col("kept") | (F.col("count") > 1)))
    rows = pack_row_struct(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    result = _join_on_ids(rows, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        result = result.union(
            _join_on_ids(rows, repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
        )
    return unpack_row_struct(result, {})
