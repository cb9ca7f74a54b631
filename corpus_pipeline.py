"""Build the shard manifest of a training mix from raw documents.

The pipeline filters toxic documents, removes near-duplicates, drops documents that overlap a benchmark,
resamples the rest by source weight, and assigns the result to balanced shards. Each stage is written to
Parquet and read back by the next, so losing an executor requires recomputing at most one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import with_contamination
from creditloom.llm.mixing import (
    assign_round_robin_weights,
    explode_copies,
    with_mix_copies,
)
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.queries import (
    MAX_EPOCHS,
    MIX_SHARE,
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.sharding import shard_manifest
from creditloom.llm.texts import word_count
from creditloom.llm.toxicity import drop_toxic, fit_toxicity
from creditloom.sources.storage import new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags.

    Null or empty text is scored as a single empty window, and long text gets its most toxic window's score.
    Duplicate rows are kept or dropped together. If there are no labels, nothing is dropped.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a similarity of at least 0.8. Long texts are
    compared in full. Rows with null or empty text or a null ID never match and are kept. Other duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram from a ``benchmark`` item, or a shorter item in full.

    Null and empty texts are kept, and long texts are scanned without truncation. Duplicate rows are kept or
    dropped together. If the benchmark is empty, nothing is dropped.
    """
    flagged_df = with_contamination(
        pack_row_struct(docs, text=F.col("text")),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return unpack_row_struct(flagged_df.filter(~F.col("contaminated")), {})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero or more copies of each row.

    Null is treated as a separate source. Texts with no words are included only in full epochs of their
    source, and long texts are never truncated. Duplicate rows count as separate documents.
    """
    packed_df = pack_row_struct(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return unpack_row_struct(
        explode_copies(
            with_mix_copies(
                packed_df, word_count("row.text"), weights, MIX_SHARE, MAX_EPOCHS
            )
        ),
        {},
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest with the size, checksum, shard and slot of each row in the mix.

    Null text is treated as empty. Duplicate rows get separate slots and are colocated in one shard where
    balancing allows. Texts larger than a shard are not split.
    """
    return shard_manifest(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's result to a new table under ``output_dir``, named after the stage, and return the last.

    Every stage except the last preserves the columns of ``documents``, including extra columns with any
    name. Empty input produces empty output at every stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shard manifest for ``documents`` in ``sf_dir``, writing stage outputs to shared scratch space."""
    return write_stages(spark, sf_dir, new_scratch_folder(spark))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    write_stages(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
