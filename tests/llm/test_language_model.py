import math
import random
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creditloom.llm import pitman_yor, queries
from creditloom.llm.blocks import RecordCodec, blocks_to_columns
from creditloom.llm.chunks import BOUNDARY_TOKEN, chunk_corpus, common_words
from creditloom.llm.perplexity import score_documents
from creditloom.llm.pitman_yor import (
    PAIR_MODEL,
    WORD_MODEL,
    Parameters,
    fit_language_model,
    hash_pairs,
)
from creditloom.llm.routing import FAN_OUT, Route
from creditloom.llm.seating import (
    Seating,
    restaurant_log_likelihoods,
    sample_level_parameters,
    table_log_likelihoods,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df

END_TOKEN = " "
CYCLIC_VOCABULARY = [f"w{i}" for i in range(12)]


def compute_unigram_stats(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), END_TOKEN]
    )
    denominator = counts.total() + len(counts) + 1
    for tokens in ([*words_of(text), END_TOKEN] for text in texts):
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), base_score


@pytest.mark.parametrize("rows", [0, 1000])
def test_record_codec_round_trip_is_lossless(rows):
    codec = RecordCodec("test", "word", "change nothing", "samples", 3)
    rng = np.random.default_rng(1)
    records = {
        "word": rng.integers(2**64, size=rows, dtype=np.uint64),
        "change": rng.integers(-(2**61), 2**61, rows),
        "nothing": np.zeros(rows, int),
        "samples": rng.integers([[256], [257], [2**40]], size=(3, rows)),
    }
    unpacked = codec.unpack(codec.pack(records), codec.pack(records))
    np.testing.assert_equal(
        unpacked, {name: np.tile(column, 2) for name, column in records.items()}
    )


def count_all_to_all_blocks(num_nodes, fan_out):
    """Send one record from every node to every node, verify delivery, and return the block count across all hops."""
    codec = RecordCodec("test", numbers="value")
    node_ids = np.arange(num_nodes)
    spans = Route(num_nodes, fan_out).spans

    def group_by_receiver(blocks):
        blocks_by_receiver = defaultdict(list)
        for block in blocks:
            blocks_by_receiver[block.receiver].append(block)
        return {
            receiver: pa.record_batch(blocks_to_columns(group))
            for receiver, group in blocks_by_receiver.items()
        }

    messages = enumerate(
        {"value": node_ids * num_nodes + sender} for sender in node_ids
    )
    hops = [
        [
            block
            for sender, records in messages
            for block in codec.deal(node_ids, sender, records, spans[0])
        ]
    ]
    for span in spans[1:]:
        hops.append(
            [
                block
                for relay, batch in group_by_receiver(hops[-1]).items()
                for block in codec.forward(batch, relay, span)
            ]
        )
    received = group_by_receiver(hops[-1])
    for receiver in node_ids:
        np.testing.assert_equal(
            codec.receive(received[receiver]),
            (node_ids, {"value": receiver * num_nodes + node_ids}),
        )
    return sum(map(len, hops))


def test_block_count_scales_near_linearly_with_chunks_and_shards():
    assert count_all_to_all_blocks(256, fan_out=32) < 5 * count_all_to_all_blocks(
        64, fan_out=32
    )
    assert count_all_to_all_blocks(101, fan_out=3) <= 101 * 4 * len(Route(101, 3).spans)


def test_sweep_reseats_every_customer_of_a_large_dish(monkeypatch):
    seated_counts, original_add = [], Seating.add
    monkeypatch.setattr(
        Seating,
        "add",
        lambda *args: seated_counts.extend(args[1]) or original_add(*args),
    )
    seating = Seating(np.ones(1, int), np.array([20_000_000]))
    seating.sweep(1000.0, 0.5, np.random.default_rng(1))
    assert sum(seated_counts) == seating.customers()[0] == 20_000_000
    # About 900 tables are created, and each survives a later step of the sweep with probability at least 7/8.
    assert 900 * (1 - (7 / 8) ** 8) < seating.tables[0] < 900


def test_sweep_supports_billions_of_customers_per_dish():
    seating = Seating(np.array([2]), np.array([3 * 10**11, 10**11]))
    seating.sweep(10.0, 0.5, np.random.default_rng(1))
    assert seating.customers()[0] == 4 * 10**11 and seating.sizes[0] == pytest.approx(
        3e11, rel=1e-4
    )


@pytest.mark.parametrize("customers", [2, 6, 40])
def test_gibbs_sweeps_converge_to_exact_table_count_distribution(customers):
    discount = 0.6
    new_table_weight = 1.5
    num_dishes = 4000
    # Generalised Stirling numbers give the total weight of all seating arrangements for each table count.
    stirling = np.eye(1, customers + 1)[0]
    for num_seated in range(customers):
        stirling = (
            np.roll(stirling, 1)
            + (num_seated - discount * np.arange(customers + 1)) * stirling
        )
    exact_weights = stirling * new_table_weight ** np.arange(customers + 1)

    seating = Seating(np.ones(num_dishes, int), np.full(num_dishes, customers))
    rng = np.random.default_rng(1)
    for _ in range(150):
        seating.sweep(new_table_weight, discount, rng)
    assert (seating.customers() == customers).all() and (seating.sizes > 0).all()
    frequencies = np.bincount(seating.tables, minlength=customers + 1) / num_dishes
    np.testing.assert_allclose(
        frequencies, exact_weights / exact_weights.sum(), atol=0.02
    )


def test_recovers_parameters_of_simulated_restaurants():
    rng, restaurants = random.Random(1), []
    for _ in range(300):
        sizes = []
        for _ in range(100):
            (table,) = rng.choices(
                range(len(sizes) + 1),
                [*(size - 0.4 for size in sizes), 4 + 0.4 * len(sizes)],
            )
            sizes[table : table + 1] = [sum(sizes[table : table + 1]) + 1]
        restaurants.append(sizes)
    log_likelihoods = restaurant_log_likelihoods(
        np.full(300, 100), np.array(list(map(len, restaurants)))
    )
    params = sample_level_parameters(
        log_likelihoods + table_log_likelihoods(np.concatenate(restaurants)),
        np.random.default_rng(1),
    )
    assert params == pytest.approx((0.4, 4))


def walk(seed):
    """Generate text by a random walk over the cyclic vocabulary, with steps of one (75%) or two (25%)."""
    positions = np.random.default_rng(seed).choice([1, 1, 1, 2], 40).cumsum() + seed
    return " ".join(CYCLIC_VOCABULARY[position % 12] for position in positions)


def fit_on_walks(spark, num_partitions, fan_out=FAN_OUT):
    docs = documents(spark, [walk(seed) for seed in range(200)]).repartition(
        num_partitions
    )
    return fit_language_model(
        chunk_corpus(docs, chunk_bytes=9000),
        burn_in=1,
        shard_tokens=3000,
        fan_out=fan_out,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_on_walks(spark, 1)


def score_texts(spark, model, texts):
    return (
        score_documents(model, chunk_corpus(documents(spark, texts).coalesce(2)))
        .toPandas()
        .sort_values("doc_id")
    )


def test_unseen_random_walks_score_near_their_entropy(spark, model):
    result = score_texts(
        spark,
        model,
        [*map(walk, range(200, 230)), " ".join(reversed(CYCLIC_VOCABULARY))],
    )
    assert (model.shards, model.tokens) == (3, 200 * 41)
    assert result.perplexity[:30].mean() < 2.2 and result.perplexity.iloc[30] > 100


def test_predictive_probabilities_sum_to_one(spark, model):
    words = WORD_MODEL.unpack(
        *(row.content for row in model.blocks.where("kind = 'word model'").collect())
    )
    by_sample = zip(model.samples, words["customers"], words["tables"])
    root_probs = dict(
        zip(
            words["word"].tolist(),
            np.mean([Parameters.root_probability(*args) for args in by_sample], axis=0),
        )
    )
    root_unknown_prob = np.mean(
        [sample.root_probability(0, 0) for sample in model.samples]
    )
    assert sum(root_probs.values()) + root_unknown_prob == pytest.approx(1)

    # After the unknown word "?" the model backs off to the root distribution, so individual factors can be divided out.
    texts = [
        "",
        "?",
        "? ?",
        *(prefix + word for prefix in ("", "? ", "w0 ") for word in CYCLIC_VOCABULARY),
    ]
    probs = 10 ** score_texts(spark, model, texts).score.to_numpy()
    (p_empty, p_unknown, p_unknown_twice), (p_single, p_after_unknown, p_after_w0) = (
        probs[:3],
        probs[3:].reshape(3, -1),
    )
    assert p_unknown_twice / p_unknown == pytest.approx(root_unknown_prob)
    p_first_unknown = p_unknown / root_probs[BOUNDARY_TOKEN]
    p_end = (
        p_after_unknown
        / p_first_unknown
        / [root_probs[xxh3_64_intdigest(word.encode())] for word in CYCLIC_VOCABULARY]
    )
    assert p_empty + p_first_unknown + (p_single / p_end).sum() == pytest.approx(1)
    assert (p_after_w0 / p_end / (p_single / p_end)[0])[1:3] == pytest.approx(
        [0.75, 0.25], abs=0.05
    )


def test_model_is_independent_of_partitioning_and_fan_out(spark, model):
    assert_same_rows(
        *(
            fitted.blocks.drop("figures")
            for fitted in (fit_on_walks(spark, 3, fan_out=2), model)
        )
    )


def measure_fit_shuffle_bytes(monkeypatch, chunks, **options):
    """Fit a model and return the shuffle bytes per block kind for each exchange."""
    shuffle_bytes = []
    original_exchange = pitman_yor.exchange

    def exchange_spy(blocks, *args):
        shuffle_bytes.append(
            dict(blocks.groupBy("kind").agg(F.sum(F.length("content"))).collect())
        )
        return original_exchange(blocks, *args)

    monkeypatch.setattr(pitman_yor, "exchange", exchange_spy)
    fit_language_model(chunks, burn_in=0, **options)
    return shuffle_bytes


def test_sweeps_shuffle_dishes_once_without_fingerprints(spark, monkeypatch):
    num_words = 5000
    chunks = chunk_corpus(
        documents(spark, [" ".join(f"w{i}" for i in range(num_words))] * 2).coalesce(1)
    )
    *_, context_bytes, root_bytes, final_bytes = measure_fit_shuffle_bytes(
        monkeypatch, chunks
    )
    assert "dishes" in context_bytes and "dishes" not in root_bytes
    assert sum(context_bytes.values()) + sum(root_bytes.values()) < 2 * 8 * num_words
    assert final_bytes["pairs"] < num_words


def test_common_word_bigrams_shuffle_under_four_bytes_each(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in random.Random(1).choices(range(5000), k=10_000))
    chunks = chunk_corpus(documents(spark, [text]).coalesce(1))
    counting_passes = measure_fit_shuffle_bytes(monkeypatch, chunks)[
        : pitman_yor.NUM_PASSES
    ]
    assert sum(
        sum(bytes_by_kind.values()) for bytes_by_kind in counting_passes
    ) < 4 * len(set(pairwise(text.split())))


def test_model_is_independent_of_common_word_limit(spark, model, monkeypatch):
    chunks = chunk_corpus(documents(spark, ["b a a a a c b b", None]).coalesce(1))
    assert common_words(chunks, limit=3).tolist() == [
        xxh3_64_intdigest(b"a"),
        xxh3_64_intdigest(b"b"),
        BOUNDARY_TOKEN,
    ]
    monkeypatch.setattr(pitman_yor, "common_words", partial(common_words, limit=5))
    assert_same_rows(
        *(
            fitted.blocks.drop("figures")
            for fitted in (fit_on_walks(spark, 1, fan_out=2), model)
        )
    )


def test_handles_shards_without_words_or_repeated_bigrams(spark):
    # With two repeated bigrams and four words, most shards have nothing to resample and no replies to send.
    texts = ["a b", "a c", "", None]
    chunks = chunk_corpus(documents(spark, texts).coalesce(1))
    model = fit_language_model(chunks, burn_in=0, shard_tokens=1)
    result = score_documents(model, chunks, passes=1).toPandas().sort_values("doc_id")
    assert model.shards == 8
    np.testing.assert_allclose(
        result.score, compute_reference_scores(model, texts, texts), rtol=1e-10
    )


def compute_reference_scores(model, training_texts, texts):
    """Score texts from independent bigram counts, using only the sampled parameters and table counts of ``model``."""

    def get_bigrams(text):
        return list(
            pairwise(
                [
                    BOUNDARY_TOKEN,
                    *(xxh3_64_intdigest(word.encode()) for word in words_of(text)),
                    BOUNDARY_TOKEN,
                ]
            )
        )

    def load_records(codec):
        return codec.unpack(
            *(
                row.content
                for row in sorted(
                    model.blocks.where(F.col("kind") == codec.name).collect()
                )
            )
        )

    def predict(params, seating, dish, parent_prob):
        (customers, tables), (total_customers, total_tables) = seating.get(
            dish, (0, 0)
        ), map(sum, zip((0, 0), *seating.values()))
        new_table_weight = (
            params.strength + params.discount * total_tables
        ) * parent_prob
        return (customers - params.discount * tables + new_table_weight) / (
            params.strength + total_customers
        )

    counts = Counter(bigram for text in training_texts for bigram in get_bigrams(text))
    sorted_bigrams = sorted(
        counts, key=lambda bigram: hash_pairs(*np.array(bigram, np.uint64)[:, None])[0]
    )
    words = load_records(WORD_MODEL)
    probabilities = defaultdict(list)
    for sample, extra_tables, root_tables in zip(
        model.samples, load_records(PAIR_MODEL)["extra_tables"], words["tables"]
    ):
        restaurants, root_customers = defaultdict(dict), Counter()
        for (context, word), extra in zip(
            sorted_bigrams, extra_tables.tolist(), strict=True
        ):
            restaurants[context][word] = counts[context, word], 1 + extra
            root_customers[word] += 1 + extra
        root = {
            word: (root_customers[word], tables)
            for word, tables in zip(words["word"].tolist(), root_tables.tolist())
        }
        for context, word in {bigram for text in texts for bigram in get_bigrams(text)}:
            parent_prob = predict(sample.root, root, word, 1 / (len(root) + 1))
            probabilities[context, word].append(
                predict(sample.contexts, restaurants[context], word, parent_prob)
            )
    return [
        sum(math.log10(np.mean(probabilities[bigram])) for bigram in get_bigrams(text))
        for text in texts
    ]


def test_scores_match_reference_implementation(spark):
    texts = [generate_text(seed, seed % 90, vocabulary=400) for seed in range(150)]
    chunks = chunk_corpus(
        documents(spark, texts).coalesce(1), F.col("doc_id") >= 120, chunk_bytes=8000
    )
    model = fit_language_model(chunks, burn_in=0, shard_tokens=2000)
    result = (
        score_documents(model, chunks, passes=1, fan_out=2)
        .toPandas()
        .sort_values("doc_id")
    )
    assert model.shards > 2 and chunks.count() > 2
    np.testing.assert_allclose(
        result.score, compute_reference_scores(model, texts[:120], texts), rtol=1e-10
    )


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [(EDGE_CASE_ROWS, "doc_id < 2"), (EDGE_CASE_ROWS, "true"), ([], "false")],
)
def test_handles_edge_case_rows_and_empty_training_set(spark, rows, held_out):
    chunks = chunk_corpus(
        with_conflicting_columns(documents(spark, rows), "held_out", "chunk"),
        F.expr(held_out),
    )
    scores = score_documents(fit_language_model(chunks, burn_in=0), chunks, passes=1)
    training_texts = [
        text
        for doc_id, text in rows
        if held_out != "true" and (doc_id is None or doc_id >= 2)
    ]
    expected_stats = compute_unigram_stats([text for _, text in rows], training_texts)
    result = scores.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(
        result,
        make_df(
            spark,
            [(doc_id, *stats) for (doc_id, _), stats in zip(rows, expected_stats)],
            result.schema,
        ),
    )
    assert scores.where(
        "score > -1e9 AND score <= 0 AND perplexity >= 1"
    ).count() == len(rows)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    result = queries.language_model_scores(spark, data_dir).toPandas()
    result = result.merge(
        brute_force.load(data_dir, "documents"), on="doc_id", how="outer"
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in result.doc_id
    ]
    expected = list(compute_unigram_stats(result.text, result.text[~result.held_out]))
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    held_out = result[result.held_out]
    assert (held_out.score - held_out.base_score).sum() > 0.3 * held_out.n_tokens.sum()
