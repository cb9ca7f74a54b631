"""Detect benchmark contamination in documents with a single pass of one Aho-Corasick automaton.

Items and documents are normalised with ``normalize_texts``, and the benchmark's words are dictionary-encoded. The
automaton stores each window of consecutive item words as a sequence of word codes, so it matches whole words only.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from creditloom.llm.automaton import Automaton
from creditloom.llm.normal_form import NormalizedTexts, normalize_texts
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.texts import as_bytes, make_text_udf

WINDOW_WORDS = 10
# With ten-word windows, each worker uses about 16 bytes of memory per byte of the benchmark.
MAX_ITEM_BYTES = 64 * 2**20

_SLICE_BYTES = 2**20
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
_MATCH_SCHEMA = (
    "struct<n_words bigint, spans array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>, "
    "item_ids array<string>>"
)


def _collect_item_texts(
    items: DataFrame, fields: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect the distinct (``item_id``, ``text``) pairs to the driver, after checking they fit in ``max_bytes``."""
    texts = items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    texts = texts.filter(F.col("text") != "").distinct()
    size = (
        texts.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if size > max_bytes:
        raise ValueError(
            f"The items hold {size} bytes. Raise max_item_bytes if the workers have the memory."
        )
    return texts.toArrow()


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return starts[np.append(0, gaps + 1)], max_ends[np.append(gaps, -1)]


def _build_spans(
    text: bytes,
    normalized: NormalizedTexts,
    word_offset: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[dict]:
    """Convert word intervals to spans of document-relative word indices and character offsets in the original text."""
    last_word_lengths = normalized.edges[ends] - normalized.edges[ends - 1] - 1
    byte_offsets = np.stack(
        [normalized.origins[starts], normalized.origins[ends - 1] + last_word_lengths]
    )
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    columns = (
        starts - word_offset,
        ends - word_offset,
        *(byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)),
    )
    return [dict(zip(_SPAN_FIELDS, span)) for span in np.transpose(columns).tolist()]


class _Matcher:
    """Automaton over all benchmark items, with a mapping from its final states to item ids."""

    def __init__(self, items: pa.Table, window: int):
        normalized = normalize_texts(items["text"].combine_chunks())
        words = normalized.words.dictionary_encode()
        word_counts = np.diff(normalized.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window, 0) + 1, 0
        )
        text_indices = parent_indices(lengths_to_offsets(window_counts))
        self._vocabulary = words.dictionary
        self._automaton = Automaton(
            words.indices.to_numpy(),
            concat_ranges(normalized.offsets[:-1], window_counts),
            np.minimum(word_counts, window)[text_indices],
        )

        self._item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()[text_indices]
        )
        self._holders = distinct(
            (self._automaton.final_states.astype(np.int64) << 32 | item_indices)[
                item_indices >= 0
            ]
        )

    def _items_of(self, states: np.ndarray) -> list[str]:
        states = distinct(states)
        starts, ends = np.searchsorted(self._holders, [states << 32, states + 1 << 32])
        return self._item_ids.take(
            distinct(self._holders[concat_ranges(starts, ends - starts)] % 2**32)
        ).to_pylist()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches. Texts are scanned as one sequence, and matches that span texts are dropped."""
        normalized = normalize_texts(texts)
        last_indices, states = self._automaton.matches(
            pc.index_in(normalized.words, self._vocabulary).fill_null(-1).to_numpy()
        )
        starts = last_indices + 1 - self._automaton.depths(states)
        rows = np.searchsorted(normalized.offsets, last_indices, "right") - 1
        valid_matches = np.flatnonzero(starts >= normalized.offsets[rows])
        valid_matches = valid_matches[np.argsort(rows[valid_matches], kind="stable")]

        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        match_offsets = run_offsets(rows[valid_matches])
        for row_matches in (
            valid_matches[start:end]
            for start, end in zip(match_offsets, match_offsets[1:])
        ):
            row = rows[row_matches[0]]
            (text,) = as_bytes(texts[row : row + 1])
            spans[row] = _build_spans(
                text,
                normalized,
                normalized.offsets[row],
                *_merged(starts[row_matches], last_indices[row_matches] + 1),
            )
            item_ids[row] = self._items_of(states[row_matches])
        columns = (
            np.diff(normalized.offsets),
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(item_ids, pa.list_(pa.string())),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Flag every word of ``text`` that is part of a ``window``-word n-gram shared with a benchmark item.

    ``items`` has an ``item_id`` and the text columns named in ``fields``, such as a question and an answer. A
    non-empty field shorter than ``window`` words is treated as a single window. The added columns are:

    - ``n_words``, ``n_hit`` (words covered by any match) and ``contaminated`` (``n_hit`` > 0);
    - ``spans``: the ranges of matched words, as word indices and as character offsets in the original
      text, zero-based and end-exclusive;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.

    The documents are read once, with no shuffle or materialisation. The automaton is broadcast, so a
    ``ValueError`` is raised if the items exceed ``max_item_bytes`` in total.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows each get a
    result, while items are deduplicated. An item with a null id still matches but is omitted from ``item_ids``.
    Other columns pass through unless they share a name with an added column. Either input may be empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    matcher = docs.sparkSession.sparkContext.broadcast(
        _Matcher(_collect_item_texts(items, fields, max_item_bytes), window)
    )
    scan_udf = make_text_udf(
        lambda texts: matcher.value.scan(texts), _MATCH_SCHEMA, _SLICE_BYTES
    )

    spans = F.col("found.spans")
    new_columns = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end_word - span.first_word,
        ),
        "contaminated": F.size(spans) > 0,
        "spans": spans,
        "item_ids": F.col("found.item_ids"),
    }
    return unpack_row_struct(pack_row_struct(docs, found=scan_udf("text")), new_columns)
