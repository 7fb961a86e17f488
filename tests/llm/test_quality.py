import random

import numpy as np
import pyarrow as pa
import pytest

from floodmark.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
)
from floodmark.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import frame, tuples

LABELS_SCHEMA = "doc_id long, quality int"

# Transforms that deliberately corrupt prose to produce low-quality examples.
JUNK_TRANSFORMS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words[:9] * 9),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def example(doc_id):
    text = prose(doc_id, 30 + doc_id % 200)
    return (
        (text, 1)
        if doc_id % 5 > 1
        else (JUNK_TRANSFORMS[doc_id // 5 % 4](text.split()), 0)
    )


def test_model_trained_on_noisy_labels_is_accurate_and_calibrated_on_held_out_texts(
    spark,
):
    rng = random.Random(0)
    examples = [example(doc_id) for doc_id in range(2400)]
    rows = [
        *enumerate(text for text, _ in examples),
        *((None, text) for text in [*EDGE_CASE_TEXTS, prose(1, 100_000)]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    noisy_labels = [
        (doc_id, label ^ (rng.random() < 0.1))
        for doc_id, (_, label) in enumerate(examples[:1800])
    ]
    model = fit_quality_model(
        docs_df,
        frame(
            spark,
            LABELS_SCHEMA,
            *noisy_labels,
            noisy_labels[0],
            (None, 1),
            (2000, None),
        ),
    )

    scores = tuples(docs_df, "doc_id", model.score())
    assert len(scores) == len(rows) + 1 and all(0 <= score <= 1 for _, score in scores)
    held_out_scores, labels = np.array(
        [
            (score, examples[doc_id][1])
            for doc_id, score in scores
            if (doc_id or 0) >= 1800
        ]
    ).T
    assert np.mean((held_out_scores >= 0.5) == labels) > 0.98
    assert [
        held_out_scores[labels == 0].mean(),
        held_out_scores[labels == 1].mean(),
    ] == pytest.approx([0.1, 0.9], abs=0.04)
    filtered_df = model.keep(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    assert tuples(
        docs_df,
        fit_quality_model(docs_df, frame(spark, LABELS_SCHEMA, *labels)).score(),
    ) == [(score,), (score,)]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert not tuples(
        fit_quality_model(empty_df, frame(spark, LABELS_SCHEMA, (1, 1))).keep(empty_df)
    )


def test_batch_statistics_match_per_text_statistics():
    texts = [*EDGE_CASE_TEXTS, "ab ab ab ab\nX1!\nX1!", prose(1)]
    batch_stats = text_statistics(pa.array(texts))
    assert batch_stats == pytest.approx(
        np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts])
    )
    assert not batch_stats[:2].any()
    ratios = dict(zip(STATISTICS, batch_stats[-2] ** 2))
    names = [
        "upper_case",
        "repeated_words",
        "top_word",
        "repeated_word_triples",
        "repeated_lines",
    ]
    assert [ratios[name] for name in names] == pytest.approx(
        [2 / 19, 4 / 6, 3 / 6, 1 / 6, 1 / 3]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, seed=1)(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 8)), abs=0.03
    )


def test_isotonic_probabilities_match_min_max_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 15)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 15))
    expected = [
        max(
            min(
                positives[a : b + 1].sum() / counts[a : b + 1].sum()
                for b in range(i, 15)
            )
            for a in range(i + 1)
        )
        for i in range(15)
    ]
    assert fit_isotonic_regression(np.arange(15), positives, counts)[
        1
    ] == pytest.approx(expected)
