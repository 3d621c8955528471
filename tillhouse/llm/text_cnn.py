"""A small convolutional text classifier, based on Kim, "Convolutional Neural Networks for Sentence Classification".

Each token is represented by three hashes: one of the full token and two of its stems, so that inflections of a known
word are recognized. Its embedding combines a learned vector, looked up by the full-token hash, with one count-based
channel per hash that measures how much more likely the hash is in positive texts than in negative ones. The
count-based channels make it possible to train on only a few dozen positive examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from tillhouse.llm.optimizer import AdamW
from tillhouse.llm.tasks import chunk_by_size

STEM_LENGTHS = (4, 6)
HASHES_PER_TOKEN = 1 + len(STEM_LENGTHS)
LEARNED_CHANNELS = 5
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PADDING = max(FILTER_WIDTHS) - 1

# Additive smoothing: a pseudocount of texts, split so that each hash is equally likely in both classes.
PRIOR_TEXTS = 8
MIN_TEXTS_TO_TRAIN = 20
TRAINING_STEPS = 600
POSITIVES_PER_STEP, NEGATIVES_PER_STEP = 8, 24
RATE = 0.02
EMBEDDING_RATE = 0.03
WEIGHT_DECAY = 0.01

CHARS_PER_PASS = 1 << 20
WORDS_PER_CONVOLUTION = 16_384


class Words(NamedTuple):
    """A tokenized batch: ``words`` is a flat array of row indices into ``hashes``, and ``starts`` holds text offsets.

    Each text is followed by ``PADDING`` pad tokens, so no filter spans two texts and empty texts still have a position.
    """

    hashes: np.ndarray
    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize texts into lowercase runs of letters, marks and digits, hashing each distinct token once."""
        chunks = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        encoded_chunks = chunks.flatten().dictionary_encode()
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+", " "
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
        encoded_tokens = tokens.flatten().dictionary_encode()
        ids_by_chunk = pa.ListArray.from_arrays(
            tokens.offsets, encoded_tokens.indices
        ).take(encoded_chunks.indices)
        offsets = ids_by_chunk.offsets.to_numpy()[chunks.offsets.to_numpy()]

        vocab = pa.concat_arrays([encoded_tokens.dictionary, pa.array([""])])
        forms = [
            vocab,
            *(pc.utf8_slice_codeunits(vocab, 0, length) for length in STEM_LENGTHS),
        ]
        hashes = np.column_stack(
            [_hash_tokens(form, seed) for seed, form in enumerate(forms)]
        )
        token_ids = np.insert(
            ids_by_chunk.flatten().to_numpy(),
            np.repeat(offsets[1:], PADDING),
            len(vocab) - 1,
        )
        return cls(hashes, token_ids, offsets[:-1] + PADDING * np.arange(len(texts)))


@dataclass
class TextCnn:
    """A text CNN with embeddings for the ``known`` hashes, multi-width filters, max pooling and a logistic output.

    ``evidence`` and ``embeddings`` have one row per known hash, plus a final zero row for out-of-vocabulary hashes.
    """

    known: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's positive-class probability. Long texts are convolved in full, in overlapping chunks."""
        hashes, token_ids, starts = Words.of(texts)
        rows = self.rows_of(hashes)
        vectors = np.hstack([self.evidence[rows], self.embeddings[rows[:, 0]]])
        pooled = np.full((len(self.filter_bias), len(texts)), -np.inf, np.float32)
        last_pad_idx = np.append(starts[1:], len(token_ids)) - 1
        token_ids = np.pad(token_ids, (0, PADDING), "edge")
        for start in range(0, len(token_ids) - PADDING, WORDS_PER_CONVOLUTION):
            conv_out = self.convolve(
                vectors.take(
                    token_ids[start : start + WORDS_PER_CONVOLUTION + PADDING], axis=0
                )
            )
            text_slice = slice(
                np.searchsorted(last_pad_idx, start),
                np.searchsorted(starts, start + conv_out.shape[1]),
            )
            _mask_padding_windows(conv_out, last_pad_idx[text_slice] - start)
            chunk_max = np.maximum.reduceat(
                conv_out, np.maximum(starts[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return _sigmoid(
            self.activations(pooled).T @ self.output.astype(np.float64)
            + self.output_bias
        )

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to row indices in ``evidence`` and ``embeddings``."""
        indices = np.searchsorted(self.known, hashes)
        return np.where(
            np.append(self.known, np.uint32(0))[indices] == hashes,
            indices,
            len(self.known),
        ).astype(np.int32)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return feature maps of shape (filters, positions), excluding the last ``PADDING`` positions."""
        return np.vstack(
            [
                weights @ _sliding_windows(vectors, width).T
                for width, weights in zip(FILTER_WIDTHS, self.filters)
            ]
        )

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the bias and ReLU to max-pooled features of shape (filters, texts)."""
        return np.maximum(pooled + self.filter_bias[:, None], 0)


def train(
    texts: Sequence[str], labels: np.ndarray, positive_rate: float, seed: int = 0
) -> TextCnn:
    """Fit a classifier to texts with boolean labels, calibrated to the corpus-wide class prior ``positive_rate``.

    If either class has no examples, skip training and return a model that scores every text as ``positive_rate``.
    """
    rng = np.random.default_rng(seed)
    chunks = [
        Words.of(text_chunk) for text_chunk in chunk_by_size(texts, len, CHARS_PER_PASS)
    ]
    known = np.unique(
        np.concatenate(
            [
                np.empty(0, np.uint32),
                *(np.unique(chunk.hashes[:-1]) for chunk in chunks),
            ]
        )
    )
    model = _init_model(known, rng)
    if labels.all() or not labels.any():
        model.output[:], model.output_bias[:] = 0, _logit(positive_rate)
        return model

    examples = [
        rows
        for chunk in chunks
        for rows in np.split(model.rows_of(chunk.hashes)[chunk.words], chunk.starts[1:])
    ]
    del chunks
    pa.default_memory_pool().release_unused()
    trainer = _Trainer(model, examples, labels)
    positives = np.flatnonzero(labels)
    negatives = np.flatnonzero(~labels)
    for step in range(TRAINING_STEPS):
        batch = np.append(
            rng.choice(positives, POSITIVES_PER_STEP),
            rng.choice(negatives, NEGATIVES_PER_STEP),
        )
        trainer.step(batch, 1 - step / TRAINING_STEPS)
    model.output_bias += _logit(positive_rate) - np.log(
        POSITIVES_PER_STEP / NEGATIVES_PER_STEP
    )
    return model


class _Trainer:
    """Computes a model's count-based channels, then trains its remaining parameters on mini-batches."""

    def __init__(
        self, model: TextCnn, examples: Sequence[np.ndarray], labels: np.ndarray
    ):
        self._model = model
        self._examples = examples
        self._labels = labels
        self._counts = np.zeros((2, len(model.evidence)), np.float32)
        for rows, label in zip(examples, labels):
            self._counts[int(label), rows.ravel()] += 1
        self._counts[:, -1] = 0
        class_totals = self._counts.sum(axis=1, keepdims=True) + 1
        self._prior = PRIOR_TEXTS * class_totals / class_totals.sum()
        model.evidence = self._evidence(self._counts)
        # Use leave-one-out counts to avoid target leakage: each example is encoded as an unseen text would be.
        self._held_out = np.stack(
            [
                self._evidence(self._counts - one_hot[:, None])
                for one_hot in np.eye(2, dtype=np.float32)
            ]
        )
        self._is_learned = self._counts.sum(axis=0) >= MIN_TEXTS_TO_TRAIN
        self._optimizer = AdamW(
            [*model.filters, model.filter_bias, model.output, model.output_bias],
            WEIGHT_DECAY,
        )

    def step(self, batch: np.ndarray, lr_scale: float) -> None:
        """Take one gradient step on the cross-entropy loss. Only each filter's argmax window receives a gradient."""
        model = self._model
        labels = self._labels[batch].astype(int)
        lengths = np.array([len(self._examples[i]) for i in batch])
        rows = np.concatenate([self._examples[i] for i in batch])
        evidence = self._held_out[np.repeat(labels, lengths)[:, None], rows]
        vectors = np.pad(
            np.hstack([evidence, model.embeddings[rows[:, 0]]]), ((0, PADDING), (0, 0))
        )

        conv_out = model.convolve(vectors)
        ends = lengths.cumsum()
        _mask_padding_windows(conv_out, ends - 1)
        max_idx = np.column_stack(
            [
                start + conv_out[:, start:end].argmax(axis=1)
                for start, end in zip(ends - lengths, ends)
            ]
        )
        # Max-pooled values grow with text length, so treat all negatives combined as one extra, very long negative.
        negative_max = np.where(
            labels, -np.inf, np.take_along_axis(conv_out, max_idx, axis=1)
        )
        max_idx = np.hstack(
            [
                max_idx,
                np.take_along_axis(
                    max_idx, negative_max.argmax(axis=1, keepdims=True), axis=1
                ),
            ]
        )
        hidden = model.activations(np.take_along_axis(conv_out, max_idx, axis=1))
        errors = (
            _sigmoid(model.output @ hidden + model.output_bias) - np.append(labels, 0)
        ) / len(batch)

        pooled_grads = np.outer(model.output, errors) * (hidden > 0)
        by_width = zip(
            FILTER_WIDTHS,
            model.filters,
            np.split(max_idx, len(FILTER_WIDTHS)),
            np.split(pooled_grads, len(FILTER_WIDTHS)),
        )
        filter_grads = []
        for width, weights, positions, grads in by_width:
            filter_grads.append(
                np.einsum(
                    "ft,ftc->fc", grads, _sliding_windows(vectors, width)[positions]
                )
            )
            embed_rows = rows[:, 0].take(
                positions[..., None] + np.arange(width), mode="clip"
            )
            embed_grads = (
                grads[..., None, None]
                * weights.reshape(len(weights), 1, width, -1)[..., HASHES_PER_TOKEN:]
            )
            trainable = self._is_learned[embed_rows]
            np.subtract.at(
                model.embeddings,
                embed_rows[trainable],
                lr_scale * EMBEDDING_RATE * embed_grads[trainable],
            )
        self._optimizer.step(
            [*filter_grads, pooled_grads.sum(axis=1), hidden @ errors, errors.sum()],
            lr_scale * RATE,
        )

    def _evidence(self, counts: np.ndarray) -> np.ndarray:
        """Return the signed square of the log-count ratio, so consecutive weak signals don't sum to a strong one."""
        negative, positive = np.log1p(np.maximum(counts, 0) / self._prior)
        return (positive - negative) * np.abs(positive - negative) / 8


def _init_model(known: np.ndarray, rng: np.random.Generator) -> TextCnn:
    num_channels = HASHES_PER_TOKEN + LEARNED_CHANNELS
    num_filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
    kernels = [
        rng.normal(0, 0.3 / width, (FILTERS_PER_WIDTH, width, num_channels))
        for width in FILTER_WIDTHS
    ]
    # Initialize the count-based weights as positive, since max pooling detects the presence of positive-class signals.
    for kernel in kernels:
        kernel[..., :HASHES_PER_TOKEN] = np.abs(kernel[..., :HASHES_PER_TOKEN])
    return TextCnn(
        known=known,
        evidence=np.zeros(len(known) + 1, np.float32),
        embeddings=np.zeros((len(known) + 1, LEARNED_CHANNELS), np.float32),
        filters=[
            kernel.reshape(FILTERS_PER_WIDTH, -1).astype(np.float32)
            for kernel in kernels
        ],
        filter_bias=np.zeros(num_filters, np.float32),
        output=np.full(num_filters, 0.2, np.float32),
        output_bias=np.full(1, -2, np.float32),
    )


def _hash_tokens(tokens: pa.Array, seed: int) -> np.ndarray:
    encoded = tokens.dictionary_encode()
    distinct_tokens = encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    return np.array(
        [xxh32_intdigest(token, seed) for token in distinct_tokens], np.uint32
    )[encoded.indices.to_numpy()]


def _sliding_windows(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.hstack(
        [vectors[offset : len(vectors) - PADDING + offset] for offset in range(width)]
    )


def _mask_padding_windows(conv_out: np.ndarray, last_pad_idx: np.ndarray) -> None:
    """Mask, in place, the windows that start in the padding between texts."""
    pad_idx = (last_pad_idx[:, None] - np.arange(PADDING)).ravel()
    conv_out[:, pad_idx[(pad_idx >= 0) & (pad_idx < conv_out.shape[1])]] = -np.inf


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))
