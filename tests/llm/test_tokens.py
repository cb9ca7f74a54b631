import json
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.arrays import FingerprintTable
from creditloom.llm.texts import as_bytes
from creditloom.llm.token_counts import build_token_count_table, with_token_counts
from creditloom.llm.token_store import (
    DICTIONARY_BYTES,
    read_index,
    read_token_store,
    write_token_store,
)
from creditloom.llm.tokenization import Encoder, PieceCache, TokenizerFile
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    tokenizer_path,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J̌",
    "İ",
    "Σ",
    "ß",
    "½",
    "...",
    " ",
    "  ",
    "\n",
    "\x85",
]


def load_reference_encoder(name="word_bpe_49k.json"):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_pretokenization_preserves_token_ids(name):
    encoder = Encoder(TokenizerFile.read(tokenizer_path(name)))
    reference_encode = load_reference_encoder(name)

    def assert_tokens_match(text):
        pieces = encoder.cut(pa.array([text]))
        token_ids = [encoder.encode(piece) for piece in as_bytes(pieces.vocabulary)]
        assert [
            token for code in pieces.codes for token in token_ids[code]
        ] == reference_encode(text)

    assert len(encoder.cut(pa.array(["three short words"])).codes) == 3
    assert_tokens_match(" <s> a▁ b ▁c </s>   <0x41> <unk> d ")
    assert_tokens_match(
        " ".join(
            f"a{chr(codepoint)}B's {chr(codepoint)}." for codepoint in range(0x500)
        )
    )
    fragments = (
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=3)
        | st.text(st.characters(max_codepoint=0x17F), max_size=4)
    )
    settings(max_examples=400, deadline=None, derandomize=True)(
        given(st.lists(fragments).map("".join))(assert_tokens_match)
    )()


def test_fingerprint_table_handles_collisions_and_missing_keys():
    keys = np.arange(100, dtype=np.uint64) << np.uint64(40)
    table = FingerprintTable(keys[:50], np.arange(1, 51, dtype=np.uint8))
    assert table.look_up(keys).tolist() == [*range(1, 51), *[0] * 50]
    assert FingerprintTable(keys[:0], keys[:0]).look_up(keys).sum() == 0


def test_piece_cache_is_bounded_and_retains_recently_used_entries():
    cache_misses = []
    cache = PieceCache(
        Encoder(TokenizerFile.read(tokenizer_path())),
        lambda ids: cache_misses.append(ids) or len(ids),
        20,
    )
    for number in range(100):
        assert cache.look_up([b"the", b"%d" % number]) == [1, len(str(number))]
        assert len(cache) <= 20
    assert len(cache_misses) == 101


@pytest.mark.parametrize("table_entries", [0, 50])
def test_token_counts_match_reference_with_and_without_broadcast_table(
    spark, table_entries
):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).coalesce(2), "n_tokens"
    )
    counts_df = with_token_counts(docs_df, tokenizer_path(), table_entries)
    encode = load_reference_encoder()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "odd.name"
    ) == sort_rows(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_match_reference_for_byte_bpe_and_sentencepiece(
    spark, data_dir, name
):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    encode = load_reference_encoder(name)
    counts = collect_sorted_rows(
        with_token_counts(docs_df, tokenizer_path(name), table_entries=1000),
        "text",
        "n_tokens",
    )
    assert counts and all(
        n_tokens == len(encode(text or "")) for text, n_tokens in counts
    )


def test_broadcast_table_size_is_bounded(spark):
    tokenizer = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_path()))
    assert (
        len(
            build_token_count_table(
                documents(spark, [generate_text(seed, 2000) for seed in range(2)]),
                tokenizer,
                50,
            )
        )
        == 50
    )


def test_empty_input_produces_empty_counts_and_store(spark, tmp_path):
    assert with_token_counts(documents(spark, []), tokenizer_path()).collect() == []
    write_token_store(
        documents(spark, []), str(tmp_path / "store"), tokenizer_path(), end_id=2
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_store_round_trips_edge_case_rows_in_order(spark, tmp_path, end_id):
    store_dir = str(tmp_path / "a store")
    encode = load_reference_encoder()
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).coalesce(2), "frame", "part"
    )
    write_token_store(docs_df, store_dir, tokenizer_path(), end_id, files=3)

    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]))
    token_ids = [[*encode(text), end_id] for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, token_ids), initial=0),
        token_ids,
    )
    assert collect_sorted_rows(
        read_token_store(spark, store_dir), "doc_id", "start", "ids"
    ) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_dir, tokenizer_path(), end_id)


def test_skewed_and_null_ids_are_split_across_files_preserving_order(spark, tmp_path):
    rows = [
        ((7, seed, None)[seed % 3], generate_text(seed, 8)) for seed in range(900)
    ] + [(2**63 - 1, "the last id")]
    docs_df = documents(spark, rows).coalesce(1)
    stored = {}
    for n_files in (1, 12):
        write_token_store(
            docs_df, str(tmp_path / str(n_files)), tokenizer_path(), 2, n_files
        )
        stored[n_files] = (
            read_token_store(spark, str(tmp_path / str(n_files)))
            .toArrow()
            .sort_by("start")
            .to_pydict()
        )
    assert stored[12] == stored[1]
    assert stored[12]["doc_id"] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert (
        read_index(spark, str(tmp_path / "12")).toPandas().file.value_counts().max()
        < 200
    )


class TestStoreOfShortDocuments:
    TEXTS = [generate_text(seed, 60) for seed in range(1500)]

    @pytest.fixture
    def store(self, spark, tmp_path):
        write_token_store(
            documents(spark, self.TEXTS).coalesce(2),
            str(tmp_path / "s"),
            tokenizer_path(),
            2,
            files=2,
        )
        return tmp_path / "s"

    def test_frames_support_random_access_and_dictionary_improves_compression(
        self, spark, store
    ):
        dictionary = zstandard.ZstdCompressionDict(
            (store / "dictionary.zstd").read_bytes()
        )
        assert dictionary.dict_id() and len(dictionary) <= DICTIONARY_BYTES
        entry = read_index(spark, str(store)).where("doc_id = 777").first()
        expected = load_reference_encoder()(self.TEXTS[777])
        frame = (store / "data" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert np.frombuffer(decompressed, "<u2").tolist() == [*expected, 2]
        assert len(frame) < 0.9 * len(zstandard.compress(decompressed))

        (store / "data" / "part-000000-lostattempt.bin").write_bytes(b"half a file")
        filtered_df = read_token_store(spark, str(store), F.col("doc_id").isin(3, 777))
        assert (
            collect_sorted_rows(filtered_df, "doc_id", "ids")[1]
            == (777, [*expected, 2])
            and filtered_df.count() == 2
        )

    def test_detects_corrupt_data_file_and_dictionary(self, spark, store):
        filename = min(json.loads((store / "manifest.json").read_text())["file_starts"])
        content = (store / "data" / filename).read_bytes()
        (store / "data" / filename).write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
        with pytest.raises(PySparkException, match="checksum"):
            read_token_store(spark, str(store)).collect()
        (store / ".dictionary.zstd.crc").unlink()
        (store / "dictionary.zstd").write_bytes(b"another dictionary")
        with pytest.raises(ValueError, match="dictionary"):
            read_token_store(spark, str(store))


def test_token_queries_match_reference_tokenizer(spark, small_data_dir):
    docs_pdf = brute_force.load(small_data_dir, "documents").sort_values("doc_id")
    encode = load_reference_encoder()
    token_ids = [[*encode(text), 2] for text in docs_pdf.text]
    sizes = docs_pdf.text.str.encode("utf-8").str.len()
    expected_counts = [
        (doc_id, size, len(ids) - 1, len(ids) > 2049)
        for doc_id, size, ids in zip(docs_pdf.doc_id, sizes, token_ids)
    ]
    actual_df = queries.token_counts(spark, small_data_dir)
    assert collect_sorted_rows(
        actual_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sort_rows(expected_counts)

    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids)
    expected_rows = zip(
        docs_pdf.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    actual_df = queries.token_store_round_trip(spark, small_data_dir)
    assert collect_sorted_rows(
        actual_df, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == sort_rows(expected_rows)
