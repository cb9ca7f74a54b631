"""A text classifier that runs the recurrent network over overlapping sliding windows of words.

Each word is represented by two concatenated vectors: its word embedding and the sum of its character
n-gram embeddings, so that out-of-vocabulary words still carry signal. A text's score is the maximum over
its windows, so one positive passage is enough regardless of the text's length.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm import recurrent
from creditloom.llm.arrays import (
    FingerprintTable,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from creditloom.llm.texts import as_bytes, hash_strings, split_words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
NGRAM_SIZES = range(3, 11)
FEATURES_PER_KIND = 4096
MIN_FEATURE_TEXTS = 3
EMBEDDING_SIZE = 8
HIDDEN_UNITS = 16

TRAINING_ROUNDS = 3
STEPS_PER_ROUND = 60
BATCH_WINDOWS = 128
NETWORK_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.1

_SCORING_WINDOWS = 512
_BLOCK_WORDS = 4096
_WHOLE_WORD = 0
_FEATURE_KINDS = (_WHOLE_WORD, *NGRAM_SIZES)


class TextWindows:
    """Texts as normalized, dictionary-encoded words in sliding windows. A text without words has one empty window."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), string.punctuation
        ).dictionary_encode()
        self.spellings = as_bytes(normalized.dictionary)
        self.codes = normalized.indices.to_numpy()[words.codes]
        self.word_offsets = words.offsets

        windows_per_text = (
            -(-np.maximum(np.diff(words.offsets) - WINDOW_WORDS, 0) // WINDOW_STRIDE)
            + 1
        )
        self.offsets = lengths_to_offsets(windows_per_text)
        self.text_numbers = text_ids = parent_indices(self.offsets)
        self._starts = words.offsets[text_ids] + WINDOW_STRIDE * (
            np.arange(len(text_ids)) - self.offsets[text_ids]
        )
        self._ends = words.offsets[text_ids + 1]

    def words_of(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the word codes of the given windows with shape (step, window), padded with -1 past the end of a text."""
        positions = self._starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self._ends[window_ids]
        codes = np.full(positions.shape, -1)
        codes[mask] = self.codes[positions[mask]]
        return codes


def _extract_ngram_features(
    words: Sequence[bytes], sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word codes and the fingerprints of their n-grams of the given ``sizes``, in blocks of ``_BLOCK_WORDS`` words."""
    for start in range(0, len(words) + 1, _BLOCK_WORDS):
        padded = [b" %b " % word for word in words[start : start + _BLOCK_WORDS]]
        codes = np.arange(start, start + len(padded), dtype=np.int32)
        if _WHOLE_WORD in sizes:
            yield codes, hash_strings(padded)
        characters = np.frombuffer(b"".join(padded), np.uint8)
        word_codes = np.repeat(codes, np.fromiter(map(len, padded), np.int64))
        hashes = characters.astype(np.uint64)
        for size in range(2, max(sizes) + 1):
            hashes = hashes[:-1] * np.uint64(257) + characters[size - 1 :]
            if size in sizes:
                within_word = np.flatnonzero(
                    word_codes[: len(hashes)] == word_codes[size - 1 :]
                )
                yield word_codes[within_word], mix_hash64(hashes[within_word])


class _EmbeddingBags:
    """Maps each distinct word to the embedding rows of its in-vocabulary features."""

    def __init__(self, windows: TextWindows, vocabulary: FingerprintTable):
        lookups = (
            (codes, vocabulary.look_up(keys))
            for codes, keys in _extract_ngram_features(
                windows.spellings, _FEATURE_KINDS
            )
        )
        codes, rows = map(
            np.concatenate,
            zip(*((codes[rows > 0], rows[rows > 0] - 1) for codes, rows in lookups)),
        )
        self._rows = rows.astype(np.int32)[np.argsort(codes, kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(codes, minlength=len(windows.spellings))
        )

    def of(self, word_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``word_codes`` and embedding rows, with one entry per feature."""
        lengths = self._offsets[word_codes + 1] - self._offsets[word_codes]
        return (
            parent_indices(lengths_to_offsets(lengths)),
            self._rows[concat_ranges(self._offsets[word_codes], lengths)],
        )


def _scatter_add_columns(
    columns: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in columns], axis=1
    ).astype(np.float32)


class WindowClassifier(NamedTuple):
    """A trained classifier. Its size is bounded by the module constants, regardless of the training data."""

    weights: recurrent.Weights
    vocabulary: FingerprintTable
    embeddings: np.ndarray

    def embed(self, bags: _EmbeddingBags, word_codes: np.ndarray) -> np.ndarray:
        """Return one embedding per word in ``word_codes``, plus a final row of zeros for padding."""
        vectors = np.zeros((len(word_codes) + 1, self.embeddings.shape[1]), np.float32)
        for start in range(0, len(word_codes), _BLOCK_WORDS):
            block = word_codes[start : start + _BLOCK_WORDS]
            positions, rows = bags.of(block)
            vectors[start : start + len(block)] = _scatter_add_columns(
                self.embeddings.T.take(rows, 1), positions, len(block)
            )
        return vectors

    def window_logits(self, windows: TextWindows, bags: _EmbeddingBags) -> np.ndarray:
        """Compute the logit of every window."""
        vectors = self.embed(bags, np.arange(len(windows.spellings)))
        logits = np.empty(windows.offsets[-1])
        for start in range(0, len(logits), _SCORING_WINDOWS):
            batch = slice(start, start + _SCORING_WINDOWS)
            codes = windows.words_of(batch)
            logits[batch] = recurrent.forward(
                self.weights, vectors.take(codes, 0).swapaxes(1, 2), codes >= 0
            ).logits
        return logits

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. A higher score means that label 1 is more likely."""
        windows = TextWindows(texts)
        logits = self.window_logits(windows, _EmbeddingBags(windows, self.vocabulary))
        return recurrent.sigmoid(np.maximum.reduceat(logits, windows.offsets[:-1]))


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and inverse indices, using half the memory of ``np.unique``. Sorts ``keys`` in place."""
    order = np.argsort(keys).astype(np.int32)
    inverse = np.empty(len(keys), np.int32)
    keys.sort()
    runs = run_offsets(keys)
    inverse[order] = np.repeat(np.arange(len(runs) - 1, dtype=np.int32), np.diff(runs))
    return keys[runs[:-1]], inverse


def _select_discriminative_features(
    windows: TextWindows, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature kind, yield the top features by log-likelihood ratio between labels, and their evidence scores.

    Evidence ranges from 0 to 1. A high score requires both a likelihood ratio above the best expected by
    chance among this many features, and a high rate of label 1 among the texts containing the feature.
    """
    codes_per_text = [
        distinct(windows.codes[start:end])
        for start, end in zip(windows.word_offsets, windows.word_offsets[1:])
    ]
    for kind in _FEATURE_KINDS:
        word_codes, keys = map(
            np.concatenate, zip(*_extract_ngram_features(windows.spellings, [kind]))
        )
        keys, feature_ids = _factorize_keys(keys)
        offsets = lengths_to_offsets(
            np.bincount(word_codes, minlength=len(windows.spellings))
        )
        counts = np.zeros((2, len(keys)), np.int32)
        for label, codes in zip(labels, codes_per_text):
            counts[
                label,
                feature_ids[
                    concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
                ],
            ] += 1
        priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        is_frequent = counts.sum(axis=0) >= MIN_FEATURE_TEXTS
        keys = keys[is_frequent]
        counts = counts[:, is_frequent]

        label_rates = counts / counts.sum(axis=0)
        log_likelihood_ratio = (
            counts * np.log(np.maximum(label_rates, 1e-9) / priors)
        ).sum(axis=0)
        confidence = recurrent.sigmoid(log_likelihood_ratio - np.log1p(len(keys)))
        evidence = (
            confidence * np.maximum((label_rates[1] - priors[1]) / priors[0], 0) ** 3
        )
        top_features = np.argsort(-log_likelihood_ratio, kind="stable")[
            :FEATURES_PER_KIND
        ]
        yield keys[top_features], evidence[top_features]


class _Trainer:
    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int):
        self._texts = TextWindows(texts)
        self._labels = labels
        self._rng = np.random.default_rng(seed)
        pa.default_memory_pool().release_unused()
        features_by_kind = list(_select_discriminative_features(self._texts, labels))
        keys, evidence = map(np.concatenate, zip(*features_by_kind))
        # Word embeddings occupy the first half of the input vector, and n-gram embeddings the second.
        is_ngram = (np.arange(len(keys)) >= len(features_by_kind[0][0])).astype(
            np.int64
        )
        self._own_half = (
            np.arange(2 * EMBEDDING_SIZE) // EMBEDDING_SIZE == is_ngram[:, None]
        )
        self.model = WindowClassifier(
            recurrent.init_weights(2 * EMBEDDING_SIZE, HIDDEN_UNITS, self._rng),
            FingerprintTable(keys, np.arange(1, len(keys) + 1, dtype=np.int32)),
            np.zeros((len(keys), 2 * EMBEDDING_SIZE), np.float32, order="F"),
        )
        self._warm_start(is_ngram, evidence)
        self._bags = _EmbeddingBags(self._texts, self.model.vocabulary)
        self._adam = recurrent.Adam(self.model.weights, NETWORK_LEARNING_RATE)

    def _warm_start(self, is_ngram: np.ndarray, evidence: np.ndarray) -> None:
        """Initialize one embedding component to each feature's evidence score, and make one hidden unit attend to it.

        Text-level labels do not identify the relevant window, so this guides window selection in the first round.
        """
        self.model.embeddings[np.arange(len(evidence)), is_ngram * EMBEDDING_SIZE] = (
            evidence
        )
        weights = self.model.weights
        update_index = HIDDEN_UNITS
        candidate_index = 2 * HIDDEN_UNITS
        weights["input"][:, candidate_index, [0, EMBEDDING_SIZE]] = 1
        weights["input"][:, update_index], weights["gate_bias"][:, update_index] = 0, 2
        weights["attention"][[0, HIDDEN_UNITS]] = weights["output"][
            [0, HIDDEN_UNITS]
        ] = 4
        weights["output_bias"][:] = -3

    def train_round(self) -> None:
        """Select the top-scoring window of each text, and take gradient steps on class-balanced batches of them."""
        logits = self.model.window_logits(self._texts, self._bags)
        order = np.lexsort(
            (self._rng.random(len(logits)), logits, self._texts.text_numbers)
        )
        top_windows = order[self._texts.offsets[1:] - 1]
        labels = np.repeat([0, 1], BATCH_WINDOWS // 2)
        for _ in range(STEPS_PER_ROUND):
            batch = [
                self._rng.choice(top_windows[self._labels == label], BATCH_WINDOWS // 2)
                for label in (0, 1)
            ]
            self._descend(np.concatenate(batch), labels)

    def _descend(self, batch: np.ndarray, labels: np.ndarray) -> None:
        model = self.model
        codes = self._texts.words_of(batch)
        mask = codes >= 0
        unique_codes, codes[mask] = np.unique(codes[mask], return_inverse=True)
        inputs = model.embed(self._bags, unique_codes)[codes].swapaxes(1, 2)
        result = recurrent.forward(model.weights, inputs, mask, remember=True)
        logit_grads = (recurrent.sigmoid(result.logits) - labels).astype(
            np.float32
        ) / len(batch)
        weight_grads, input_grads = recurrent.backward(
            model.weights, result, logit_grads
        )
        self._adam.step(weight_grads)

        word_grads = _scatter_add_columns(
            input_grads.swapaxes(0, 1)[:, mask], codes[mask], len(unique_codes)
        )
        positions, rows = self._bags.of(unique_codes)
        rows, inverse = np.unique(rows, return_inverse=True)
        embedding_grads = _scatter_add_columns(
            word_grads.T[:, positions], inverse, len(rows)
        )
        model.embeddings[rows] -= (
            EMBEDDING_LEARNING_RATE * embedding_grads * self._own_half[rows]
        )


def train_classifier(
    texts: pa.Array, labels: np.ndarray, seed: int
) -> WindowClassifier:
    """Train on text-level 0/1 ``labels``. With a single class, every score is that label; with no labels, it is 0."""
    trainer = _Trainer(texts, labels, seed)
    if len(set(labels)) < 2:
        trainer.model.weights["output_bias"][:] = np.inf if labels.any() else -np.inf
        return trainer.model
    for _ in range(TRAINING_ROUNDS):
        trainer.train_round()
    return trainer.model
