"""A document quality classifier: kernel ridge regression on text statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only fixed-size Gram matrices, which each partition accumulates from its labelled rows. Keeping one
matrix per fold allows the penalty to be chosen by cross-validation and gives every labelled row an
out-of-fold score for fitting the isotonic calibration. The final model uses all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import present
from floodmark.llm.frames import hash_bucket, ceil_div, apply_corpus_settings
from floodmark.llm.text_statistics import STATISTICS, text_statistics
from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import materialize

_NUM_FOLDS = 3
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_CALIBRATION_BINS = 500
_EXAMPLES_PER_TASK = 250_000

# Bound z-scores so one outlier statistic cannot push kernel similarity to every labelled row to zero.
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 3.0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample frequencies, using the typical distance between standardised rows as the kernel bandwidth."""
        frequencies = np.random.default_rng(seed).normal(
            size=(len(stddev), num_features // 2)
        ) / np.sqrt(2 * len(stddev))
        return cls(mean, np.maximum(stddev, _MIN_STDDEV), frequencies)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ridge score (``knots``) to probability of label 1."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null text is scored as empty."""
        features = self.features
        weights = self.weights
        knots = self.knots
        probabilities = self.chances

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    features(text_statistics(texts)) @ weights, knots, probabilities
                )
            )

        return quality_score(text)

    def keep(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``min_score``, preserving all columns."""
        return apply_corpus_settings(docs).where(self.score() >= min_score)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, num_features: int = 512, seed: int = 0
) -> QualityModel:
    """Fit a model that predicts ``labels`` (doc_id, quality of 0 or 1) from the text of ``docs`` alone.

    Labels with a null in either column are ignored, and multiple labels for a doc_id are averaged.
    Documents are not deduplicated. With no labelled documents every text scores 0.5, and with labels
    of only one class every text scores as that class. Other columns are ignored.
    """
    moments = {
        "centre": F.array(*map(F.mean, STATISTICS)),
        "spread": F.array(*map(F.stddev_pop, STATISTICS)),
    }
    examples = materialize(
        _build_training_examples(docs, labels), "examples", **moments
    )
    mean, stddev = (
        np.nan_to_num(np.array(examples.measures[name], float)) for name in moments
    )
    feature_map = FourierFeatures.draw(mean, stddev, num_features, seed)
    if not examples.count:
        return QualityModel(
            feature_map,
            np.zeros(feature_map(mean[None]).size),
            np.zeros(1),
            np.full(1, 0.5),
        )

    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil_div(examples.count, _EXAMPLES_PER_TASK),
    )
    training_df = examples.rows.coalesce(num_partitions)
    sums = _compute_normal_equations(training_df, feature_map)
    penalty = min(_RIDGE_PENALTIES, key=partial(_cross_validation_error, sums))
    fold_weights = np.array(
        [_solve_ridge(sums.sum(axis=0) - fold_sums, penalty) for fold_sums in sums]
    )
    knots, probabilities = fit_isotonic_regression(
        *_compute_calibration_bins(training_df, feature_map, fold_weights)
    )
    return QualityModel(
        feature_map, _solve_ridge(sums.sum(axis=0), penalty), knots, probabilities
    )


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-decreasing probabilities to bins sorted by score, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, bins_per_pool = np.array(pools).T
    return scores, np.repeat(
        np.clip(pooled_positives / pooled_counts, 0, 1), bins_per_pool.astype(int)
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join text statistics to labels and assign folds. Statistics are computed first to avoid shuffling text."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    doc_statistics = (
        apply_corpus_settings(docs)
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_compute_batch_statistics, schema)
    )
    mean_labels = (
        labels.where(present("doc_id", "quality"))
        .groupBy("doc_id")
        .agg(F.mean("quality").alias("label"))
    )
    return join_dimension(doc_statistics, mean_labels, "doc_id", how="inner").select(
        *STATISTICS, "label", hash_bucket(_NUM_FOLDS, "doc_id").alias("fold")
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **dict(zip(STATISTICS, text_statistics(batch["text"]).T)),
            }
        )


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of features and label, aggregating partial sums by matrix row."""
    dim = feature_map(feature_map.centre[None]).size + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, dim, dim))
        for batch in batches:
            for start in range(0, len(batch), 2048):
                chunk = batch.slice(start, 2048)
                design = np.column_stack(
                    [
                        feature_map(_to_statistics_matrix(chunk)),
                        chunk["label"].to_numpy(),
                    ]
                )
                for fold in range(_NUM_FOLDS):
                    fold_design = design[chunk["fold"].to_numpy() == fold]
                    sums[fold] += fold_design.T @ fold_design
        if sums.any():
            yield pa.record_batch(
                {
                    "line": np.arange(_NUM_FOLDS * dim),
                    "sums": list(sums.reshape(-1, dim)),
                }
            )

    def sum_matrix_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["sums"].flatten().to_numpy().reshape(-1, dim).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"line": [key[0].as_py()], "sums": [total]})

    schema = "line long, sums array<double>"
    matrix_rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .applyInArrow(sum_matrix_row, schema)
    )
    return (
        matrix_rows.toArrow()
        .sort_by("line")["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(_NUM_FOLDS, dim, dim)
    )


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    penalties = np.append(np.full(len(sums) - 2, penalty), 1e-9)
    return np.linalg.solve(sums[:-1, :-1] + np.diag(penalties), sums[:-1, -1])


def _cross_validation_error(sums: np.ndarray, penalty: float) -> float:
    residual_weights = [
        np.append(_solve_ridge(sums.sum(axis=0) - fold_sums, penalty), -1)
        for fold_sums in sums
    ]
    return sum(
        weights @ fold_sums @ weights
        for weights, fold_sums in zip(residual_weights, sums)
    )


def _compute_calibration_bins(
    examples: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> list[np.ndarray]:
    """Return the mean score, label sum and row count of a bounded number of bins, sorted by score."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores_by_fold = feature_map(_to_statistics_matrix(batch)) @ fold_weights.T
            out_of_fold_scores = scores_by_fold[
                np.arange(len(batch)), batch["fold"].to_numpy()
            ]
            yield pa.record_batch(
                {"score": out_of_fold_scores, "label": batch["label"]}
            )

    bins = (
        examples.mapInArrow(score_out_of_fold, "score double, label double")
        .groupBy(F.width_bucket("score", F.lit(-0.5), F.lit(1.5), _CALIBRATION_BINS))
        .agg(
            F.mean("score").alias("score"),
            F.sum("label").alias("positives"),
            F.count("*").alias("size"),
        )
        .toArrow()
        .sort_by("score")
    )
    return [bins[name].to_numpy() for name in ("score", "positives", "size")]
