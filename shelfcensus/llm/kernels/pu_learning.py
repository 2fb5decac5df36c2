"""Word feature extraction and a linear classifier trained on positive and unlabelled (PU) examples."""

from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.words import Ragged

# Word prefixes of these lengths are features too, so the model generalises to other forms of a word.
STEM_BYTES = (4, 5)

_SEPARATORS = bytes(set(range(128)) - set((ascii_letters + digits).encode()))


def extract_word_features(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's lowercased words and their stems, including duplicates."""
    data = words.to_utf8_bytes(pc.utf8_lower(texts))
    starts, sizes = words.word_spans(data, _SEPARATORS)
    span_lengths = [sizes, *(np.minimum(sizes, stem_size) for stem_size in STEM_BYTES)]
    hashes = np.stack(
        [
            words.span_hashes(data.values, starts.values, lengths)
            for lengths in span_lengths
        ],
        axis=1,
    )
    return Ragged(hashes.ravel().view(np.int64), starts.bounds * len(span_lengths))


def get_feature_indices(texts: pa.Array, vocabulary: pd.Index) -> Ragged:
    """Return the distinct ``vocabulary`` indices of each text's features, dropping out-of-vocabulary ones."""
    features = extract_word_features(texts)
    indices = vocabulary.get_indexer(features.values).astype(np.int32)
    return words.deduplicate_within_rows(
        Ragged(indices, features.bounds).where(indices >= 0)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_margins(examples: Ragged, weights: np.ndarray) -> np.ndarray:
    """Return the sum of each example's feature weights plus the bias, ``weights[-1]``."""
    return weights[-1] + np.bincount(
        examples.owners, weights[examples.values], len(examples.sizes)
    )


def fit_non_negative_pu(
    positive: Ragged,
    unlabelled: Ragged,
    prior: float,
    penalties: np.ndarray,
    steps: int = 400,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Minimise the non-negative PU risk (Kiryo et al., 2017) and return non-negative weights followed by the bias.

    Unlabelled data is a mixture in which a fraction ``prior`` is positive. The negative-class risk is therefore
    estimated as the risk on the unlabelled examples minus ``prior`` times that on the positives. A flexible model
    can drive this estimate below zero by overfitting the positives; when it does, the weights take a gradient ascent
    step on it. The loss is logistic, so scores estimate probabilities, and each weight has its own L1 penalty.
    """
    weights = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)

    def compute_gradient(examples: Ragged, margin_grads: np.ndarray) -> np.ndarray:
        feature_grads = np.bincount(
            examples.values, np.repeat(margin_grads, examples.sizes), len(penalties)
        )
        return np.append(feature_grads, margin_grads.sum()) / len(margin_grads)

    for step in range(1, steps + 1):
        positive_margins = compute_margins(positive, weights)
        unlabelled_margins = compute_margins(unlabelled, weights)
        negative_risk = (
            np.logaddexp(0, unlabelled_margins).mean()
            - prior * np.logaddexp(0, positive_margins).mean()
        )
        negative_grad = compute_gradient(
            unlabelled, sigmoid(unlabelled_margins)
        ) - prior * compute_gradient(positive, sigmoid(positive_margins))
        grad = negative_grad - prior * compute_gradient(
            positive, sigmoid(-positive_margins)
        )
        grad[:-1] = penalties + (grad if negative_risk >= 0 else -negative_grad)[:-1]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        weights -= (
            learning_rate
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
