"""A NumPy convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding concatenates one row from each of four tables. Three are indexed by different hashes of the word,
so no single collision makes two words identical. The fourth is indexed by its prefix, which generalizes to unseen
inflections. Filters of several widths are convolved over the full text. K-max pooling (Kalchbrenner et al., 2014)
keeps each filter's top two activations, which distinguishes one-off from repeated matches, and feeds a logistic unit.

Pooling propagates gradients to very few windows, so a randomly initialized network is very slow to find
the few predictive words among thousands. One channel of each table is therefore static and holds the row's naive
Bayes log-count ratio (Wang and Manning, 2012). The other channels and all filters are learned by gradient descent.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from viewlake.llm.arrays import lengths_to_offsets, concat_ranges
from viewlake.llm.words import TokenizedTexts, tokenize_normalized

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
TRAINING_STEPS = 400

_TABLES, _TABLE_BITS, _CHANNELS = 4, 18, 3
_PADDING_ROW = _TABLES << _TABLE_BITS
_STEM_BYTES = 5
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Marks the window positions that fall within each filter's width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH)[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
)[:, :, None]
_POOLING_TOP_K = 2
_CHUNK_WORDS = 2**14
_BATCH_SIZE = 32
_PRIOR_TEXTS = 8
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.02


def _get_embedding_indices(words: TokenizedTexts) -> np.ndarray:
    """Return each word's row index in each embedding table."""
    word_hashes = words.hashes()
    stem_hashes = replace(
        words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES)
    ).hashes()
    hashes = [
        word_hashes,
        word_hashes >> _TABLE_BITS,
        word_hashes >> 2 * _TABLE_BITS,
        stem_hashes,
    ]
    indices = np.empty((len(word_hashes), _TABLES), np.int32)
    for table, table_hashes in enumerate(hashes):
        indices[:, table] = (
            table_hashes & ((1 << _TABLE_BITS) - 1) | table << _TABLE_BITS
        )
    return indices


@dataclass
class TextCnn:
    """Model weights, about 13 MB regardless of the training data. The last element of ``output`` is the output bias."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = TRAINING_STEPS
    ) -> "TextCnn":
        """Train on texts and their 0/1 labels. Training is deterministic.

        If either class is missing, the model predicts a constant score, which is high only if all examples are positive.
        """
        rng = np.random.default_rng(0)
        model = cls._initial(rng)
        if len(set(labels.tolist())) < 2:
            model.output[:-1], model.output[-1] = 0, 3 if labels.any() else -3
            return model

        counts = np.zeros((2, _PADDING_ROW + 1), np.float32)
        for start in range(0, len(texts), _BATCH_SIZE):
            words = tokenize_normalized(texts[start : start + _BATCH_SIZE])
            for indices, label in zip(
                np.split(_get_embedding_indices(words), words.offsets[1:-1]),
                labels[start:],
            ):
                counts[label, indices.ravel()] += 1
        positive_fraction = float(labels.mean())
        model.embeddings[:, 0] = _log_count_ratio(counts, positive_fraction)
        # Train on leave-one-out counts, so a text's rare words have the same features as they would in unseen text.
        self_counts = np.eye(2, dtype=np.float32)[:, :, None]
        leave_one_out_ratios = np.stack(
            [
                _log_count_ratio(np.maximum(counts - self_count, 0), positive_fraction)
                for self_count in self_counts
            ]
        )

        optimizer = _Adam([model.filters, model.filter_bias, model.output])
        # Scale the embedding learning rate down as the number of epochs grows, to avoid overfitting.
        embedding_lr = _EMBEDDING_RATE * min(1, len(texts) / (steps * _BATCH_SIZE))
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for _ in range(steps):
            batch = np.concatenate(
                [
                    rng.choice(label_indices, _BATCH_SIZE // 2)
                    for label_indices in indices_by_label
                ]
            )
            model._learn(
                tokenize_normalized(texts.take(batch)),
                labels[batch],
                leave_one_out_ratios,
                optimizer,
                embedding_lr,
            )
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, without truncation. Case and punctuation are ignored."""
        words = tokenize_normalized(texts)
        indices, starts = _pad_sequences(_get_embedding_indices(words), words.counts)
        pooled = np.full((len(starts), *self.filter_bias.shape), -np.inf, np.float32)
        is_window_start = _window_start_mask(starts, words.counts)
        # Process long texts in chunks, so memory usage does not grow with the number of filters.
        for chunk_start in range(0, len(is_window_start), _CHUNK_WORDS):
            activations = self._convolve(
                self.embeddings.take(
                    indices[
                        chunk_start : chunk_start + _CHUNK_WORDS + _MAX_FILTER_WIDTH - 1
                    ],
                    axis=0,
                )
            )
            activations[
                :,
                np.flatnonzero(
                    ~is_window_start[chunk_start : chunk_start + _CHUNK_WORDS]
                ),
            ] = -np.inf
            low = np.searchsorted(starts, chunk_start, "right") - 1
            high = np.searchsorted(starts, chunk_start + _CHUNK_WORDS)
            chunk_pooled, _ = _k_max_pool(
                activations, np.maximum(starts[low:high] - chunk_start, 0)
            )
            pooled[low:high] = -np.sort(
                -np.concatenate([pooled[low:high], chunk_pooled], axis=1), axis=1
            )[:, :_POOLING_TOP_K]
        return pa.array(self._classify(pooled)[1])

    @classmethod
    def _initial(cls, rng: np.random.Generator) -> "TextCnn":
        embeddings = rng.normal(0, 0.01, (_PADDING_ROW + 1, _CHANNELS)).astype(
            np.float32
        )
        embeddings[_PADDING_ROW] = 0
        filters = rng.normal(0, 0.05, (*_FILTER_MASK.shape[:2], _TABLES * _CHANNELS))
        # Initialize each filter to approximate the mean of the static channels in its window.
        filters[:, :, ::_CHANNELS] += 1 / (_TABLES * _FILTER_MASK.sum(axis=0))
        bias = np.zeros((_POOLING_TOP_K, filters.shape[1]))
        output = np.append(np.full(bias.size, 1 / bias.size), -1)
        return cls(
            embeddings, (filters * _FILTER_MASK).astype(np.float32), bias, output
        )

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for every complete window."""
        inputs = embedded.reshape(len(embedded), -1).T
        n_windows = len(embedded) - _MAX_FILTER_WIDTH + 1
        activations = self.filters[0] @ inputs[:, :n_windows]
        for tap in range(1, _MAX_FILTER_WIDTH):
            activations += self.filters[tap] @ inputs[:, tap : tap + n_windows]
        return activations

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0).reshape(len(pooled), -1)
        return features, 0.5 + 0.5 * np.tanh(
            (features @ self.output[:-1] + self.output[-1]) / 2
        )

    def _learn(
        self,
        words: TokenizedTexts,
        labels: np.ndarray,
        static_channel: np.ndarray,
        optimizer: "_Adam",
        embedding_lr: float,
    ) -> None:
        """Run one gradient descent step on the cross-entropy loss of a batch."""
        lengths = words.counts
        indices, starts = _pad_sequences(_get_embedding_indices(words), lengths)
        embedded = self.embeddings.take(indices, axis=0)
        embedded[:, :, 0] = static_channel[
            np.repeat(labels, lengths + _MAX_FILTER_WIDTH)[:, None], indices
        ]
        activations = self._convolve(embedded)
        activations[:, np.flatnonzero(~_window_start_mask(starts, lengths))] = -np.inf
        pooled, positions = _k_max_pool(activations, starts)
        features, scores = self._classify(pooled)

        errors = scores - labels
        pooled_gradients = (
            errors[:, None] * self.output[:-1] * (features > 0)
        ).reshape(pooled.shape)
        word_positions = np.add.outer(np.arange(_MAX_FILTER_WIDTH), positions)
        windows = embedded[word_positions]
        filter_gradients = (
            np.einsum(
                "dpf,tdpfc->tfc",
                pooled_gradients,
                windows.reshape(*word_positions.shape, -1),
            )
            * _FILTER_MASK
        )
        input_gradients = np.einsum(
            "dpf,tfc->tdpfc", pooled_gradients, self.filters
        ).reshape(windows.shape)
        input_gradients[..., 0] = 0
        np.subtract.at(
            self.embeddings,
            indices[word_positions],
            (embedding_lr * input_gradients).astype(np.float32),
        )
        self.embeddings[_PADDING_ROW] = 0
        optimizer.step(
            [
                filter_gradients,
                pooled_gradients.sum(axis=0),
                np.append(errors @ features, errors.sum()),
            ]
        )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates the parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros(param.shape), np.zeros(param.shape))
            for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            _DENSE_RATE * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _k_max_pool(
    activations: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations and their positions, indexed by (text, rank, filter). Mutates ``activations``."""
    filter_indices = np.arange(len(activations))
    pooled, positions = [], []
    for _ in range(_POOLING_TOP_K):
        max_positions = starts[:, None] + [
            segment.argmax(axis=1)
            for segment in np.split(activations, starts[1:], axis=1)
        ]
        pooled.append(activations[filter_indices, max_positions])
        positions.append(max_positions)
        activations[filter_indices, max_positions] = -np.inf
    return np.stack(pooled, axis=1), np.stack(positions, axis=1)


def _log_count_ratio(counts: np.ndarray, positive_fraction: float) -> np.ndarray:
    """Return each embedding row's positive-to-negative log-count ratio, smoothed toward 0 for rare rows."""
    return np.log1p(counts[1] / (_PRIOR_TEXTS * positive_fraction)) - np.log1p(
        counts[0] / (_PRIOR_TEXTS * (1 - positive_fraction))
    )


def _pad_sequences(
    indices: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts. Return the padded indices and each text's start offset."""
    offsets = lengths_to_offsets(lengths + _MAX_FILTER_WIDTH)
    padded = np.full((offsets[-1], _TABLES), _PADDING_ROW, np.int32)
    padded[concat_ranges(offsets[:-1], lengths)] = indices
    return padded, offsets[:-1]


def _window_start_mask(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of valid window starts: every word, plus the first padding position of each empty text."""
    is_window_start = np.zeros(starts[-1] + lengths[-1] + 1, bool)
    is_window_start[concat_ranges(starts, np.maximum(lengths, 1))] = True
    return is_window_start
