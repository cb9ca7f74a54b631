import random
from hashlib import sha256
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from creditloom.llm import queries
from creditloom.llm.piece_model import BacktrackingEncoder, PieceModel
from creditloom.llm.pieces import with_decoded_text, with_piece_ids, with_round_trip
from creditloom.llm.tokenization import TokenizerFile
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_rare_character_texts,
    documents,
    sort_rows,
    generate_fuzz_texts,
    generate_text,
    collect_sorted_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_scores(seed):
    # Synthetic vocabularies cover tied scores, pieces that outscore their parts, and unreachable pieces.
    rng = random.Random(seed)
    multichar_pieces = rng.sample(
        [
            "".join(chars)
            for size in (2, 3, 4, 5)
            for chars in product("ab", repeat=size)
        ],
        35,
    )
    scores = {piece: float(rng.randrange(6)) for piece in ["a", "b", *multichar_pieces]}
    encoder = BacktrackingEncoder(
        PieceModel({piece: i for i, piece in enumerate(scores)}, scores, {}, 0, [])
    )
    for text in (
        "".join(rng.choices("aaabbb?", k=rng.randint(1, 60))) for _ in range(200)
    ):
        assert encoder.pieces(text) == reference_bpe_merge(text, scores)


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, path, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    concatenated_texts = ["".join(rng.choices(pieces, k=8)) for _ in range(4000)]
    whitespace_texts = [
        " " * width + suffix
        for width in range(1, 50)
        for suffix in ("", "a", "\n", "▁")
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *generate_fuzz_texts(4000, "▁"),
                *concatenated_texts,
                *whitespace_texts,
                generate_text(1, 5000).replace(" ", ""),
            ],
            start=10,
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "IDS", "decoded")
    result = with_decoded_text(with_piece_ids(docs, path), path)
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result, "doc_id", "ids", "decoded", "odd.name"
    ) == sort_rows(expected)


def test_round_trip_matches_sentencepiece_for_rare_characters_and_edge_cases(
    spark, path, library
):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_rare_character_texts(), start=10)]
    result = with_round_trip(
        with_conflicting_columns(documents(spark, rows), "both", "ids", "decoded"), path
    )
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids), "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, "doc_id", "ids", "decoded", "both") == sort_rows(
        expected
    )


def test_round_trip_preserves_text_longer_than_one_slice(spark, path, library):
    line = generate_text(1, 1000) + " 🙂\n"
    result = with_decoded_text(
        with_piece_ids(documents(spark, [" ".join([line] * 1000)]), path), path
    )
    assert result.selectExpr("size(ids)", "decoded = text").first() == (
        1000 * len(library.encode(line)),
        True,
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path, library):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        259,
        272,
        28705,
        400,
        *(3 + byte for byte in " é保🙂▁".encode()),
        3 + 0xFF,
        3 + 0xED,
        3 + 0xA0,
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(0, 7)) for _ in range(5000)
    ]
    rows = [
        *((ids, library.decode(ids)) for ids in id_sequences),
        (None, ""),
        ([None, -1, 32_000], library.decode([0] * 3)),
    ]
    result = with_decoded_text(
        make_df(spark, rows, "ids array<bigint>, expected string"), path
    )
    assert (
        result.count() == len(rows)
        and result.filter("NOT decoded <=> expected").collect() == []
    )


def test_empty_input_returns_no_rows(spark, path):
    assert (
        with_decoded_text(with_piece_ids(documents(spark, []), path), path).collect()
        == []
    )


def test_rejects_unsupported_model_settings(path):
    # These synthetic settings would make encoding inexact. Appending them overrides the values in the model file.
    content = TokenizerFile.read(path).content
    for setting, expected_error in [
        (b"\x12\x02\x18\x01", "merge type"),
        (b"\x1a\x02\x20\x01", "white space"),
        (b"\x0a\x06\x0a\x02zz\x18\x04", "user-defined"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            PieceModel.parse(content + setting)


def test_query_matches_sentencepiece_digests_and_encodes_once(spark, data_dir, library):
    def compute_digests(text):
        ids = library.encode(text or "")
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    docs = brute_force.load(data_dir, "documents")
    result = queries.piece_round_trip(spark, data_dir)
    assert collect_sorted_rows(result, *result.columns) == sort_rows(
        (row.doc_id, *compute_digests(row.text)) for row in docs.itertuples()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("evaluate(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
