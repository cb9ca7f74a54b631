"""Web archives: write pages as WARC files, and read WARC files as one nested row per capture.

A capture spans several records, in any order and possibly in different files. It is reassembled
by joining on the record ids referenced in ``WARC-Concurrent-To``.
"""

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.warc_format import build_capture_records, parse_records
from creditloom.llm.workers import create_task_file, open_stream, ship_package
from creditloom.scale import (
    broadcast_if_small,
    has_hot_key,
    find_hot_keys,
    skew_join,
    join_lookup,
    get_shuffle_partitions,
)
from creditloom.sources.storage import exists, qualify_path, materialize, working_tables

MIN_REVISIT_BYTES = 100
MAX_RECORDS_PER_ROW = 10_000
ARCHIVE_BYTES = 2**30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_BATCH_BYTES = 8 * 2**20
_HEADER_BYTES = 1000
_ORIGINAL_ROW_BYTES = 400
_SALTS_PER_PARTITION = 16
_ARCHIVES_SCHEMA = "name string, captures bigint, bytes bigint"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, stated_digest string, http_head string, payload_bytes bigint, payload_sha256 string, "
    "payload binary"
)


def _with_capture_metadata(pages_df: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    captures_df = pages_df.select(
        "page_id", url, payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    composite_key = F.concat_ws(
        " ", "digest", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url"
    )
    return captures_df.withColumns(
        {"capture_key": F.md5(composite_key), "payload_bytes": F.length("payload")}
    )


def _find_revisit_originals(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the page with the lowest id for each duplicated payload of at least ``min_bytes``."""
    original = F.min(
        F.struct(
            F.col("page_id").alias("original_id"),
            F.col("capture_key").alias("original_key"),
        )
    )
    eligible_df = captures_df.where(
        (F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull()
    )
    digests_df = eligible_df.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("count")
    )
    return digests_df.where(F.col("count") > 1)


def _plan_captures(captures_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Replace the payload of each revisit with a reference to its original capture."""
    lookup_df = broadcast_if_small(
        originals_df, originals_df.count() * _ORIGINAL_ROW_BYTES
    )
    hot_keys = (
        find_hot_keys(originals_df, "digest") if lookup_df is originals_df else []
    )
    is_revisit = F.coalesce(
        F.col("page_id") > F.col("original.original_id"), F.lit(False)
    )
    planned_df = skew_join(
        captures_df, lookup_df, "digest", hot_keys, "left"
    ).withColumns(
        {
            "payload": F.when(~is_revisit, F.col("payload")),
            "original": F.when(is_revisit, F.col("original")),
        }
    )
    return planned_df.select(*captures_df.columns, "original.*")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one capture per (``page_id``, ``url``, ``html``) to a new ``folder`` and return ``list_committed_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a
    response and the rest as revisits. The metadata record holds ``page-id`` and, for a revisit, ``original-page-id``.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; invalid URL characters are
    percent-encoded. A page with a null id is always a response and is never revisited. Duplicate rows are
    written again, with the same record ids. A payload is never split across records, even if it exceeds
    ``archive_bytes``. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    ship_package(spark)
    data_uri = qualify_path(spark, f"{folder}/data")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 256)
            for row in batch[i : i + 256].to_pylist()
        )
        for first_row in rows:
            file_name, stream = create_task_file(data_uri, ".warc.gz")
            with stream:
                num_bytes, num_captures = (
                    stream.write(build_capture_records(first_row, date)),
                    1,
                )
                while num_bytes < archive_bytes and (row := next(rows, None)):
                    num_bytes, num_captures = (
                        num_bytes + stream.write(build_capture_records(row, date)),
                        num_captures + 1,
                    )
            yield pa.record_batch(
                {"name": [file_name], "captures": [num_captures], "bytes": [num_bytes]}
            )

    captures_df = _with_capture_metadata(pages_df)
    with working_tables(spark) as store:
        planned_df = _plan_captures(
            captures_df, store(_find_revisit_originals(captures_df, min_revisit_bytes))
        )
        planned_df.mapInArrow(write_partition, _ARCHIVES_SCHEMA).write.parquet(
            f"{folder}/archives"
        )
    return list_committed_archives(spark, folder)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``captures`` and ``bytes`` of each file that ``write_archives`` committed to ``folder``."""
    path = F.concat(F.lit(qualify_path(spark, f"{folder}/data") + "/"), "name").alias(
        "path"
    )
    return (
        spark.read.schema(_ARCHIVES_SCHEMA)
        .parquet(f"{folder}/archives")
        .select(path, "captures", "bytes")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a crawler's output ``folder``."""
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def read_records(archives_df: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Stream the files in the ``path`` column and return one row per record. A corrupt file fails the job.

    ``payload_bytes`` and ``payload_sha256`` are computed from the bytes read. If ``with_payloads`` is false,
    only request and metadata records keep their ``payload``, so downstream joins do not shuffle page content.
    """
    spark = archives_df.sparkSession
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_stream(path) as stream:
                for record in parse_records(stream, path):
                    if (
                        not with_payloads
                        and record["record_type"] not in COMPANION_TYPES
                    ):
                        record["payload"] = None
                    records.append(record)
                    buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        archives_df.select("path")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def _links(records_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return records_df.select(
        F.col("record_id").alias(source_col),
        F.explode("concurrent_to").alias(target_col),
    )


def _join_responses(companions_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Full outer join the materialized ``captures_df`` to part 0 of the grouped companion records.

    Hot record ids, including null, are salted by file path and row index, which are stable across task
    retries. Each id gets salts in proportion to its row count, and its companions are replicated to every salt.
    """
    join_keys = ["capture_id", "part"]
    columns = (
        F.col("record_id").alias("capture_id"),
        F.lit(0).alias("part"),
        F.struct("*").alias("response"),
    )
    counts_df = captures_df.groupBy("record_id").count()
    hot_keys = find_hot_keys(counts_df, "record_id")
    if not hot_keys:
        return captures_df.select(*columns).join(companions_df, join_keys, "full")

    hot_counts = {
        key or "": count
        for key, count in counts_df.where(has_hot_key("record_id", hot_keys)).collect()
    }
    rows_per_salt = sum(hot_counts.values()) / (
        _SALTS_PER_PARTITION * get_shuffle_partitions(captures_df.sparkSession)
    )
    count_map = F.create_map(*map(F.lit, chain.from_iterable(hot_counts.items())))

    def count_salts(name: str) -> Column:
        return F.when(
            has_hot_key(name, hot_keys),
            F.ceil(count_map[F.coalesce(name, F.lit(""))] / rows_per_salt),
        ).otherwise(1)

    salt = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"),
        count_salts("record_id"),
    )
    is_replicated = (
        has_hot_key("capture_id", hot_keys)
        & F.col("capture_id").isNotNull()
        & (F.col("part") == 0)
    )
    max_salt = F.when(is_replicated, count_salts("capture_id") - 1).otherwise(0)
    replicated_df = companions_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined_df = captures_df.select(*columns, salt.alias("salt")).join(
        replicated_df, [*join_keys, "salt"], "full"
    )
    return joined_df.where(F.col("response").isNotNull() | ~is_replicated).drop("salt")


def assemble_captures(
    records_df: DataFrame, records_per_row: int = MAX_RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per response, revisit or resource, with its ``response`` and arrays of ``requests`` and ``metadata``.

    Crawlers differ in which record references the other, so links are followed in both directions. Unmatched
    request and metadata records are kept in a row with a null ``response``, keyed by the id they reference
    or, failing that, their own id. Request and metadata records are deduplicated, while each duplicate
    response produces its own row, spread across tasks if the id is a hot key. Other record types
    are ignored.

    If more than ``records_per_row`` request and metadata records reference one capture, they are split into rows
    of about that size, numbered by ``part``. The response is always in part 0.
    """
    records_df = materialize(
        records_df.where(F.col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES))
    )
    captures_df = records_df.where(F.col("record_type").isin(*CAPTURE_TYPES))
    companions_df = records_df.where(F.col("record_type").isin(*COMPANION_TYPES))

    with_backlinks_df = companions_df.join(
        _links(captures_df, "named_by", "record_id").distinct(), "record_id", "left"
    )
    target_ids = F.array_compact(F.array_append("concurrent_to", F.col("named_by")))
    linked_df = with_backlinks_df.select(
        F.explode(
            F.when(F.size(target_ids) > 0, target_ids).otherwise(F.array("record_id"))
        ).alias("capture_id"),
        "record_type",
        F.struct("record_id", "target_uri", "date", "http_head", "payload").alias(
            "record"
        ),
    )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("record_type") == record_type, F.col("record")))
        )

    aggs = {
        "requests": collect_records("request"),
        "metadata": collect_records("metadata"),
    }
    counts_df = linked_df.groupBy("capture_id").agg(
        F.count_distinct(F.xxhash64("record")).alias("count")
    )
    oversized_df = counts_df.where(F.col("count") > records_per_row)
    part = F.pmod(
        F.xxhash64("record"), F.ceil(F.coalesce("count", F.lit(1)) / records_per_row)
    ).cast("int")
    split_df = join_lookup(
        linked_df, materialize(oversized_df), "capture_id", "left"
    ).select(*linked_df.columns, part.alias("part"))
    grouped_df = (
        split_df.distinct()
        .groupBy("capture_id", "part")
        .agg(*(aggs[name].alias(name) for name in aggs))
    )
    return _join_responses(grouped_df, captures_df).withColumns(
        {name: F.coalesce(name, F.array()) for name in aggs}
    )


def extract_header_field(headers: Column, name: str) -> Column:
    """Extract the value of the first ``name: value`` line in HTTP headers or a metadata payload, or null if absent."""
    value = F.regexp_extract(
        headers.cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))
