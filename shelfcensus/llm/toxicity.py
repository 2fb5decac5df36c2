"""Toxicity scoring with non-negative positive-unlabelled (PU) learning, which needs no confirmed clean documents.

Moderators mostly review reported content, so negative labels are scarce or biased. The unlabelled corpus is used
instead, corrected by the class prior (the known fraction of toxic documents).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import (
    configure_arrow_batch_size,
    text_or_empty,
    sample_by_hash,
)
from shelfcensus.llm.kernels import pu_learning, words
from shelfcensus.llm.kernels.words import Batches, Ragged
from shelfcensus.storage import scratch_scope, checkpoint_to_scratch

# Feature selection thresholds: the G statistic, and the estimated fraction of matching documents that are toxic.
_MIN_EVIDENCE = 12.0
_MIN_PRECISION = 2 / 3
# Regularisation strength per weight, expressed as the loss of this many positive examples.
_PENALTY = 0.3


@dataclass(frozen=True)
class TrainingLimits:
    """Upper bounds on the data collected to the driver for training, regardless of corpus size."""

    # Training sample sizes: confirmed toxic documents, and documents sampled from the whole corpus.
    positives: int = 10_000
    unlabelled: int = 50_000
    # Candidate features: the most frequent among the positives, which are then counted over the whole corpus.
    features: int = 2**18
    # Selected features: those with the highest G statistic, each of which gets a weight.
    cues: int = 2**12


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words and stems that indicate toxicity, and their weights. The last weight is the bias."""

    cues: np.ndarray
    weights: np.ndarray


def _get_top_features(texts: DataFrame, limit: int) -> pd.Series:
    """Return the document frequencies of the ``limit`` most frequent features that occur in more than one text."""

    def count_features(batches: Batches) -> Batches:
        for batch in words.split_batches(batches):
            features = words.deduplicate_within_rows(
                pu_learning.extract_word_features(batch["text"])
            ).values
            yield pa.record_batch(
                [*np.unique(features, return_counts=True)], ["feature", "texts"]
            )

    totals = (
        texts.mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
    )
    top_features = (
        totals.where("texts > 1")
        .orderBy(F.desc("texts"), "feature")
        .limit(limit)
        .toArrow()
    )
    return pd.Series(
        top_features["texts"].to_numpy(), top_features["feature"].to_numpy()
    )


def _count_document_frequencies(texts: DataFrame, features: pd.Index) -> np.ndarray:
    """Count the texts that contain each of ``features``."""

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(len(features), np.int64)
        for batch in words.split_batches(batches):
            counts += np.bincount(
                pu_learning.get_feature_indices(batch["text"], features).values,
                minlength=len(features),
            )
        yield pa.record_batch(
            {"at": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_features, "at long, texts long")
        .groupBy("at")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    return np.bincount(
        totals["at"].to_numpy(), totals["texts"].to_numpy(), len(features)
    )


def _select_features(
    positive_counts: pd.Series,
    corpus_counts: np.ndarray,
    labelled_fraction: float,
    prior: float,
    limit: int,
) -> pd.Index:
    """Select, by G-test, features whose documents are labelled toxic far above the base rate ``labelled_fraction``."""
    hits = positive_counts.to_numpy()
    expected = corpus_counts * labelled_fraction
    misses = corpus_counts - hits
    g_statistic = 2 * (
        hits * np.log(hits / expected)
        + misses * np.log((misses + 1e-9) / (corpus_counts - expected + 1e-9))
    )
    significant = np.flatnonzero(
        (g_statistic >= _MIN_EVIDENCE) & (prior * hits / expected >= _MIN_PRECISION)
    )
    return positive_counts.index[
        significant[np.argsort(-g_statistic[significant], kind="stable")[:limit]]
    ]


def _sample_examples(documents: DataFrame, features: pd.Index, limit: int) -> Ragged:
    """Sample up to ``limit`` documents and return their feature indices, in an order independent of partitioning."""

    @F.arrow_udf("array<int>")
    def featurise(texts: pa.Array) -> pa.Array:
        return words.apply_in_batches(
            lambda batch: pu_learning.get_feature_indices(batch, features).as_lists(),
            texts,
        )

    sample = checkpoint_to_scratch(
        sample_by_hash(documents, limit, "doc_id", "text").select(
            "draw", featurise("text").alias("cues")
        )
    )
    return words.from_lists(
        sample.orderBy("draw").limit(limit).toArrow()["cues"].to_pylist()
    )


def train_toxicity_model(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text), using those in ``toxic_ids`` (doc_id) as positives and all as unlabelled.

    ``prior`` is the fraction of all documents that are toxic, labelled or not. Ids are used only to look up and
    sample examples. Null, duplicate and unmatched ``toxic_ids`` are ignored; documents are not deduplicated.
    If there are no documents or no positives, the model scores every text as ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    configure_arrow_batch_size(documents)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    corpus = documents.select("doc_id", text_or_empty().alias("text"))
    positive_ids = sample_by_hash(
        toxic_ids.select("doc_id").dropna().distinct(), limits.positives, "doc_id"
    )
    positive_ids = F.broadcast(positive_ids.orderBy("draw").limit(limits.positives))
    with scratch_scope(documents.sparkSession):
        positives = checkpoint_to_scratch(corpus.join(positive_ids, "doc_id", "semi"))
        positive_counts = _get_top_features(positives, limits.features)
        corpus_counts = _count_document_frequencies(
            corpus.select("text"), positive_counts.index
        )
        features = _select_features(
            positive_counts,
            corpus_counts,
            positives.count() / max(corpus.count(), 1),
            prior,
            limits.cues,
        )
        positive_sample = _sample_examples(positives, features, limits.positives)
        unlabelled_sample = _sample_examples(corpus, features, limits.unlabelled)
    if not len(positive_sample.sizes) or not len(unlabelled_sample.sizes):
        return ToxicityModel(np.empty(0, np.int64), np.log([prior / (1 - prior)]))
    penalties = np.full(len(features), _PENALTY * prior / len(positive_sample.sizes))
    return ToxicityModel(
        features.to_numpy(),
        pu_learning.fit_non_negative_pu(
            positive_sample, unlabelled_sample, prior, penalties
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``: the probability that ``text`` is toxic, based only on the words of the full text.

    All rows are kept, identical texts get identical scores, and empty input gives empty output. Each feature counts
    once regardless of text length. A null or empty text scores the same as any text with no matching features.
    """
    configure_arrow_batch_size(documents)
    features = pd.Index(model.cues)
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            pu_learning.sigmoid(
                pu_learning.compute_margins(
                    pu_learning.get_feature_indices(texts, features), weights
                )
            )
        )

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return words.apply_in_batches(score_batch, texts)

    return documents.withColumn("score", score_texts(text_or_empty()))
