import random
import string
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries, recurrent, toxicity
from creditloom.llm.arrays import mix_hash64
from creditloom.llm.texts import hash_strings
from creditloom.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from creditloom.llm.window_classifier import (
    NGRAM_SIZES,
    WINDOW_STRIDE,
    WINDOW_WORDS,
    TextWindows,
    train_classifier,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def with_word(text, word, seed):
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


def rude(seed):
    # "Grozzle" is a made-up word that stands in for a toxic term.
    return with_word(generate_text(seed, 80), f"grozzle{seed % 7}", seed)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            rude(seed) if seed % 3 == 0 else generate_text(seed, 80)
            for seed in range(240)
        ]
        + [None],
    )
    labels = [(seed, int(seed % 3 == 0)) for seed in range(240)] + [
        (240, 0),
        (1, None),
        (None, 1),
        (404, 1),
        (3, 0),
    ]
    labels_df = with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text")
    return fit_toxicity(with_conflicting_columns(docs_df, "toxic"), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    grad_logits = np.array([0.7, -1.3])
    grad_weights, grad_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, True), grad_logits
    )

    def compute_loss():
        return recurrent.forward(weights, inputs, mask).logits @ grad_logits

    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("words", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 500])
def test_windows_overlap_and_cover_every_word(words):
    codes = TextWindows(pa.array([" ".join(f"w{i}" for i in range(words))])).words_of(
        slice(None)
    )
    assert set(codes.ravel()) - {-1} == set(range(words))
    assert (
        codes[WINDOW_STRIDE:, :-1] == codes[: WINDOW_WORDS - WINDOW_STRIDE, 1:]
    ).all()


def reference_logit(weights, inputs):
    """Compute one window's logit with a loop-based bidirectional GRU and attention pooling."""

    def iter_hidden_states(direction, embeddings):
        state = np.zeros(weights["recurrent"].shape[2])
        for embedding in embeddings:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    states = np.hstack(
        [
            list(iter_hidden_states(0, inputs)),
            list(iter_hidden_states(1, inputs[::-1]))[::-1],
        ]
    )
    return (
        np.average(
            states @ weights["output"], weights=np.exp(states @ weights["attention"])
        )
        + weights["output_bias"][0]
    )


def reference_word_embedding(model, word):
    padded_word = f" {word.lower().strip(string.punctuation)} ".encode()
    ngrams = [
        padded_word[i : i + size]
        for size in NGRAM_SIZES
        for i in range(len(padded_word) - size + 1)
    ]
    hashes = np.array(
        [
            reduce(lambda acc, byte: (acc * 257 + byte) % 2**64, ngram)
            for ngram in ngrams
        ],
        np.uint64,
    )
    vocab_ids = model.vocabulary.look_up(
        np.append(mix_hash64(hashes), hash_strings([padded_word]))
    )
    return model.embeddings[vocab_ids[vocab_ids > 0] - 1].sum(axis=0)


def test_text_score_matches_max_reference_window_score(model):
    texts = [
        "Grozzle!",
        generate_text(1, 32),
        generate_text(2, 33),
        rude(3),
        f"{generate_text(4, 200)} grozzled",
        f"GROZZLE, {generate_text(5, 56)}",
    ]
    for text, score in zip(texts, model.score(pa.array(texts))):
        inputs = [reference_word_embedding(model, word) for word in text.split()]
        starts = range(
            0, max(len(inputs) - WINDOW_WORDS, 0) + WINDOW_STRIDE, WINDOW_STRIDE
        )
        max_logit = max(
            reference_logit(model.weights, inputs[start : start + WINDOW_WORDS])
            for start in starts
        )
        assert score == pytest.approx(1 / (1 + np.exp(-max_logit)), rel=1e-4)


def test_classifier_learns_word_order():
    def make_texts(seeds):
        phrases = "never grozzle", "grozzle never"
        return pa.array(
            [
                with_word(generate_text(seed, 20), phrases[seed % 2], seed)
                for seed in seeds
            ]
        )

    train_texts = pa.concat_arrays(
        [
            make_texts(range(400)),
            pa.array([generate_text(seed, 20) for seed in range(400, 800)]),
        ]
    )
    model = train_classifier(train_texts, np.array([0, 1] * 200 + [0] * 400), seed=1)
    assert (
        (model.score(make_texts(range(1000, 1200))) >= 0.5)
        == np.tile([False, True], 100)
    ).mean() > 0.9


def test_generalizes_to_holdout_texts_unseen_spellings_and_long_texts(model):
    clean_texts = [generate_text(seed, 80) for seed in range(1000, 1100)]
    long_text = generate_text("long", 30_000)
    toxic_texts = [
        *map(rude, range(1100, 1200)),
        f"{long_text} GROZZLES!",
        f"grozzled {long_text}",
    ]
    assert (
        model.score(pa.array([*clean_texts, long_text])).max()
        < 0.5
        <= model.score(pa.array(toxic_texts)).min()
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, rude(6))]), "toxicity"
    )
    scores = collect_sorted_rows(with_toxicity(docs_df, model), "doc_id", "toxicity")
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (2, 3)] == pytest.approx(
        [dict(scores)[1]] * 2, rel=1e-3
    )
    non_toxic_rows = collect_sorted_rows(
        drop_toxic(docs_df, model), "doc_id", "text", "toxicity"
    )
    assert non_toxic_rows == sort_rows((*row, "mine") for row in EDGE_CASE_ROWS)
    assert with_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    model = fit_toxicity(
        documents(spark, ["a text"]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.score(pa.array(["a text", "another", None])).tolist() == [score] * 3


@pytest.mark.parametrize(
    ("documents_each", "bytes_each", "expected"), [(10, 10**6, 20), (100, 500, 10)]
)
def test_training_sample_respects_document_and_byte_limits(
    spark, monkeypatch, documents_each, bytes_each, expected
):
    monkeypatch.setattr(
        toxicity,
        "train_classifier",
        lambda texts, labels, seed: (len(texts), labels.sum()),
    )
    df = spark.range(1000).selectExpr(
        "id AS doc_id", "lpad(string(id), 100, 'x') AS text", "id % 4 = 0 AS toxic"
    )
    assert fit_toxicity(df, df, documents_each, bytes_each) == (expected, expected // 2)


def test_training_sample_includes_long_texts_and_skips_oversized_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "train_classifier",
        lambda texts, labels, seed: list(map(len, texts.to_pylist())),
    )
    text_expr = "lpad(string(id), element_at(array(10, 200, 9000), int(id % 3) + 1), 'x') AS text"
    df = spark.range(900).selectExpr("id AS doc_id", text_expr, "1 AS toxic")
    sizes = fit_toxicity(df, df, sample_bytes=3000)
    assert sum(sizes) == 3000 and sizes.count(200) >= 10


def test_toxicity_query_is_accurate_on_holdout_documents(spark, data_dir):
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        brute_force.load(data_dir, "labels"), on="doc_id"
    )
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() >= 0.95
