"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.alignment import align_tokenizers
from creditloom.llm.chunks import chunk_corpus
from creditloom.llm.decontamination import with_contamination
from creditloom.llm.importance import (
    HashedNgrams,
    fit_importance,
    with_sample_rank,
    with_importance,
)
from creditloom.llm.minhash import MinHash
from creditloom.llm.mixing import assign_round_robin_weights, with_mix_copies
from creditloom.llm.near_duplicates import find_near_duplicate_groups
from creditloom.llm.neighbours import find_neighbours
from creditloom.llm.perplexity import score_documents
from creditloom.llm.pieces import with_round_trip
from creditloom.llm.pitman_yor import fit_language_model
from creditloom.llm.sharding import shard_manifest
from creditloom.llm.texts import word_count
from creditloom.llm.token_counts import with_token_counts
from creditloom.llm.token_store import read_token_store, write_token_store
from creditloom.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity
from creditloom.llm.warc import (
    assemble_captures,
    extract_header_field,
    read_records,
    write_archives,
)
from creditloom.sources.storage import materialize, new_scratch_folder
from creditloom.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
END_ID = 2
SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
QUERY_SPACING = 20
NEIGHBOURS = 20
DUPLICATE_SIMILARITY = 0.85
IMPORTANCE_FEATURES = HashedNgrams(shortest=1, longest=1, buckets=10_000)
DRAWN_SHARE = 0.1
MIN_DRAWN_WORDS = 20
DRAW_SEED = 2024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _get_tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _array_length(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), _get_tokenizer_path()
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matched item ids."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each one's offset, token count and checksum."""
    store_dir = f"{new_scratch_folder(spark)}/tokens"
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_dir,
        _get_tokenizer_path(),
        END_ID,
    )
    stored_df = read_token_store(spark, store_dir, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so key-based resharding does not apply."""
    return shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each page's capture."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{new_scratch_folder(spark)}/warc"
    )
    captures = assemble_captures(read_records(archives, with_payloads=False))
    response = F.col("response")
    metadata = F.get("metadata", 0).payload
    is_revisit = response.record_type == "revisit"
    content_length = extract_header_field(response.http_head, "Content-Length").cast(
        "bigint"
    )
    header_digest = F.substring_index(response.stated_digest, ":", -1)
    return captures.select(
        extract_header_field(metadata, "page-id").cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(response.payload_bytes)
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(response.payload_sha256)
        .alias("payload_digest"),
        response.record_type.alias("record_type"),
        extract_header_field(metadata, "original-page-id")
        .cast("bigint")
        .alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_df = with_mix_copies(
        sizes_df,
        F.col("size"),
        assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 20th embedding, with sampled recall and the fraction of vectors scored."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHash(DUPLICATE_SIMILARITY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding one fifth out of training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(0, 5)
    return with_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a model trained on six of seven folds."""
    chunks = chunk_corpus(
        read_corpus_table(spark, data_dir, "documents"), held_out=_is_in_fold(2, 7)
    )
    model = fit_language_model(chunks)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(model, chunks).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark, and rank a 10% weighted sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    model = fit_importance(docs, target, IMPORTANCE_FEATURES)
    weighted_df = materialize(
        with_importance(docs.select("doc_id", "text"), model).drop("text")
    )
    return with_sample_rank(weighted_df, DRAWN_SHARE, MIN_DRAWN_WORDS, DRAW_SEED).drop(
        "n_words"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_path = _get_tokenizer_path(PIECE_MODEL)
    return with_round_trip(docs, model_path).select(
        "doc_id",
        _array_length("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report alignment and link frequency statistics."""
    docs = read_corpus_table(spark, data_dir, "documents")
    alignment = align_tokenizers(
        docs, _get_tokenizer_path(BYTE_TOKENIZER), _get_tokenizer_path(PIECE_MODEL)
    )
    return alignment.documents.select(
        "doc_id",
        _array_length("a_ids").alias("n_a"),
        _array_length("b_ids").alias("n_b"),
        _array_length("a_links").alias("n_groups"),
        _array_length("b_links").alias("n_links"),
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256"),
    )
