"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import nested_literal
from creditloom.llm.rows import unpack_row_struct, pack_row_struct
from creditloom.llm.samples import SEED, bounded_sample, sampling_hash
from creditloom.llm.shingles import shingle_sets
from creditloom.llm.texts import slice_batches, make_text_udf
from creditloom.llm.window_classifier import WindowClassifier, train_classifier
from creditloom.sources.storage import working_tables

THRESHOLD = 0.5
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 6 * 2**20

_LABELS = (0, 1)
_SKETCH_SHINGLES = 3


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Return a stratified sample of untruncated texts, capped at ``documents`` texts and ``max_bytes`` per label."""
    toxic = F.col("toxic")
    sample_key = sampling_hash(seed, "doc_id")
    labels = labels.select("doc_id", toxic.cast("int")).filter(
        F.col("doc_id").isNotNull() & toxic.isin(*_LABELS)
    )
    counts = dict(labels.groupBy(toxic).count().collect())
    negatives, positives = (
        bounded_sample(
            labels.filter(toxic == i), documents, sample_key, counts.get(i, 0)
        )
        for i in _LABELS
    )
    sampled_labels = (
        negatives.union(positives).groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with working_tables(docs.sparkSession) as materialize:
        sample = materialize(
            sample.groupBy(sample_key.alias("draw"), toxic).agg(
                F.max(text).alias("text")
            )
        )
        remaining_bytes = dict.fromkeys(_LABELS, max_bytes)
        skipped_keys = []
        for key, label, size in sorted(
            sample.select("draw", toxic, F.octet_length("text")).collect()
        ):
            if size > remaining_bytes[label]:
                skipped_keys.append(key)
            else:
                remaining_bytes[label] -= size
        is_skipped = F.array_contains(
            nested_literal(skipped_keys, "array<bigint>"), F.col("draw")
        )
        return sample.filter(~is_skipped).toArrow().sort_by("draw")


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates per label using bottom-k shingle sketches, to avoid overfitting to repeated texts."""
    seen, keep_mask = set(), []
    doc_shingles = (
        hashes
        for batch in slice_batches(sample.to_batches(), 2**20)
        for hashes in shingle_sets(batch["text"]).each()
    )
    for shingles, label in zip(doc_shingles, sample["toxic"].to_pylist()):
        sketch = {(label, shingle) for shingle in shingles[:_SKETCH_SHINGLES].tolist()}
        keep_mask.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return sample.filter(pa.array(keep_mask, pa.bool_()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = SEED,
) -> WindowClassifier:
    """Train a classifier on ``docs`` joined on ``doc_id`` to ``labels``, using rows where ``toxic`` is 0 or 1.

    Each class is capped at ``sample_documents`` untruncated texts and ``sample_bytes`` of text. Texts are sampled
    in seeded order, skipping only those that exceed the remaining budget. Among near-duplicates, the first is kept.
    Null labels and labels with no matching document are ignored. If an id is sampled with both labels, 1 takes
    precedence. If only one class is present, every text scores as that label; with no labels, every text scores 0.
    """
    sample = _drop_near_duplicates(
        _sample_labelled_texts(docs, labels, sample_documents, sample_bytes, seed)
    )
    return train_classifier(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(np.int64),
        seed,
    )


def with_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Add ``toxicity``, the maximum score (0 to 1) over all windows of ``text``, without a shuffle.

    Scores depend only on the text, so identical texts get the same score. A null or empty text is scored as one
    empty window. An existing ``toxicity`` column is overwritten, and all others are preserved. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.withColumn("toxicity", score_udf(F.make_valid_utf8("text")))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity is below ``threshold``, with their columns unchanged."""
    scored = with_toxicity(pack_row_struct(docs, text=F.col("text")), model)
    return unpack_row_struct(scored.filter(F.col("toxicity") < threshold), {})
