import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from creditloom.llm.automaton import Automaton
from creditloom.llm.decontamination import with_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lower,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items, window):
    def tokenize(content):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(content))

    item_ids_by_ngram = defaultdict(list)
    for item_id, words in ((item_id, tokenize(content)) for item_id, content in items):
        for i in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[tuple(words[i : i + window])].append(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for i, size in (
            (i, size) for size in ngram_sizes for i in range(len(words) - size + 1)
        ):
            if (ngram := tuple(words[i : i + size])) in item_ids_by_ngram:
                matched_positions.update(range(i, i + size))
                matched_ids.update(item_ids_by_ngram[ngram])
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions), "mine"


def assert_matches_brute_force(spark, rows, items, window):
    docs = with_conflicting_columns(documents(spark, rows), "found", "spans", "N_HIT")
    result_df = with_contamination(
        docs, make_df(spark, items, ITEMS_SCHEMA), window=window
    )
    expected = sort_rows(brute_force(rows, items, window))
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "found"
        )
        == expected
    )
    return result_df


@pytest.mark.parametrize("seed", range(10))
def test_automaton_finds_all_pattern_occurrences(seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(3, size=200)
    text = rng.choice([-1, 0, 1, 2], 1000, p=[0.04, 0.32, 0.32, 0.32])
    text[300:500] = symbols
    starts = rng.integers(100, size=40)
    lengths = rng.integers(1, 2 + 11 * seed, size=40)
    automaton = Automaton(symbols, starts, lengths)
    expected = {
        (i + length - 1, state)
        for start, length, state in zip(starts, lengths, automaton.final_states)
        for i in range(len(text))
        if np.array_equal(text[i : i + length], symbols[start : start + length])
    }
    assert sorted(zip(*automaton.matches(text))) == sorted(expected)
    assert (automaton.depths(automaton.final_states) == lengths).all()


@pytest.mark.parametrize("window", [1, 4])
def test_overlapping_and_nested_windows(spark, window):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "ab", "b", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(2, 9))) for item_id in range(12)]
    rows = [(doc_id, make_text(rng.randint(0, 60))) for doc_id in range(100)]
    assert_matches_brute_force(spark, rows, items, window)


def test_10mb_benchmark_uses_single_scan_without_shuffle_or_writes(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = generate_text(1, 300_000, vocabulary=100_000).split()
    items = [
        (item_id, " ".join(rng.choices(vocabulary, k=rng.randint(8, 72))))
        for item_id in range(40_000)
    ]
    assert sum(len(text) for _, text in items) > 10 * 2**20
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 50)} {rng.choice(items)[1][doc_id % 90 :]} {generate_text(-doc_id, 50)}",
        )
        for doc_id in range(300)
    ]
    rows.append(
        (300, " ".join(rng.choices(vocabulary, k=700_000)) + f" {items[-1][1]}")
    )

    monkeypatch.setattr(DataFrameWriter, "parquet", None)
    plan = (
        assert_matches_brute_force(spark, rows, items, 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_items_exceeding_max_item_bytes(spark):
    with pytest.raises(ValueError, match="max_item_bytes"):
        with_contamination(
            documents(spark, []),
            make_df(spark, [(1, "ten bytes!")], ITEMS_SCHEMA),
            max_item_bytes=10,
        )


def test_handles_edge_case_documents_and_items(spark):
    long_text_suffix = " ".join(generate_text("long", 30_000).split()[-12:])
    items = [
        (10, long_text_suffix),
        (9, "one"),
        (9, "one"),
        (10, "ONE!"),
        (None, "an id"),
        (3, None),
        (4, "?!"),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, items, 10)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_documents_or_items(spark, rows, items):
    assert_matches_brute_force(spark, rows, items, 10)


def test_span_offsets_index_original_text(spark):
    # Synthetic benchmark question.
    item_rows = [("q1", "which river is longest", "the blue één")]
    items = make_df(spark, item_rows, "item_id string, question string, answer string")
    text = "🙂 保险 -- WHICH  river,\nis longest? Surely The Blue één. Not the blueish één, nor longest the blue."
    (row,) = with_contamination(
        documents(spark, [text]), items, ["question", "answer"], window=3
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHICH  river,\nis longest",
        "The Blue één",
    ]
    assert [(span.first_word, span.end_word) for span in row.spans] == [(2, 6), (7, 10)]
