import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm.importance import (
    HashedNgrams,
    fit_importance,
    with_sample_rank,
    with_importance,
)
from creditloom.llm.numbering import materialize_with_ordered_row_numbers
from creditloom.llm.prefix_crc import running_crcs, substring_crcs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_fuzz_texts,
    lower,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def brute_force(rows, target, ngrams, percent, min_words, seed):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(ngrams.shortest, ngrams.longest + 1)
        ngram_texts = (
            " ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % ngrams.buckets for ngram in ngram_texts]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([text for _, text in rows], target)
    )
    source_total = source_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in hash_ngrams(text)
        ]
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(log_ratios), weight, weight + gumbel_noise, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(map(tuple, scored))


def run_importance_sampling(spark, rows, target, ngrams, percent, min_words, seed):
    docs = with_conflicting_columns(
        documents(spark, rows), "found", "place", "score", "RANK", "n_words"
    )
    weighted_df = with_importance(
        docs, fit_importance(docs, documents(spark, target), ngrams)
    )
    return with_sample_rank(weighted_df, percent / 100, min_words, seed)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 300_000])
def test_substring_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    content = rng.integers(256, size=size, dtype=np.uint8)
    starts, ends = np.sort(
        [[0, size], [size, size], *rng.integers(size + 1, size=(300, 2))]
    ).T
    expected = [zlib.crc32(content[start:end]) for start, end in zip(starts, ends)]
    assert substring_crcs(running_crcs(content), starts, ends).tolist() == expected


@pytest.mark.parametrize(
    "ngrams",
    [HashedNgrams(1, 1), HashedNgrams(1, 3, 97), HashedNgrams(4, 5, 2**20)],
    ids=str,
)
def test_edge_case_weights_and_sample_match_brute_force(spark, ngrams):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_fuzz_texts(200), start=10)]
    args = (
        rows,
        [None, "", "ONE a row", generate_text(1, 300), *generate_fuzz_texts(20)],
        ngrams,
        60,
        1,
        2024,
    )
    result_df = run_importance_sampling(spark, *args)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force(*args)
    assert set(collect_sorted_rows(result_df, "found", "place", "odd.name")) == {
        ("mine",) * 3
    }


@pytest.mark.parametrize(
    "rows, target, percent",
    [([], ["a"], 50), ([(1, "a")], [], 100), ([(1, "a")], ["a"], 0)],
)
def test_handles_empty_inputs_and_empty_sample(spark, rows, target, percent):
    args = rows, target, HashedNgrams(), percent, 0, 1
    assert collect_sorted_rows(
        run_importance_sampling(spark, *args), *RESULT_COLUMNS
    ) == brute_force(*args)


def test_handles_sample_cutoff_within_duplicates_and_text_exceeding_slice_size(spark):
    rows = [*[(7, "the same words")] * 40, (8, "y" * 5_000_000 + " end")]
    args = rows, ["the same words"], HashedNgrams(), 50, 0, 1
    assert collect_sorted_rows(
        run_importance_sampling(spark, *args), *RESULT_COLUMNS
    ) == brute_force(*args)


def test_oversamples_documents_similar_to_target(spark):
    def generate_target_text(seed):
        return (
            generate_text(seed, 200, vocabulary=100)
            .replace("a", "y")
            .replace("e", "w")
            .replace("i", "q")
        )

    rows = [
        (
            doc_id,
            (
                generate_target_text(doc_id)
                if doc_id % 10 == 0
                else generate_text(doc_id, 200, vocabulary=100)
            ),
        )
        for doc_id in range(500)
    ]
    result_df = run_importance_sampling(
        spark,
        rows,
        [generate_target_text(-seed) for seed in range(1, 200)],
        HashedNgrams(),
        5,
        0,
        1,
    )
    assert (
        result_df.where("rank IS NOT NULL")
        .agg(F.avg((F.col("doc_id") % 10 == 0).cast("int")))
        .first()[0]
        > 0.7
    )


def test_row_numbering_distributes_skewed_keys_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("IF(id % 2 = 0, 3000, id) AS key")
    numbered = (
        materialize_with_ordered_row_numbers(skewed_df, "place", F.desc("key"))
        .withColumn("file", F.input_file_name())
        .toPandas()
    )
    assert (
        sorted(numbered.place) == list(range(6000))
        and numbered.sort_values("place").key.is_monotonic_decreasing
    )
    assert numbered.file.value_counts().max() < 1200
