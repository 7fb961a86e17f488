"""Detect and redact PII with weak supervision, using only Spark's built-in functions.

Emails, IP addresses, card numbers and international phone numbers are detected by rules. For harder
types, broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. One
pass counts the vote combinations over the whole corpus. From this small aggregate, expectation-maximisation
estimates the labelers' reliabilities and trains a classifier, whose weights are inlined in the query plan
as literals. Spans stay inside their document's row, so no text is ever shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import let
from floodmark.llm.expressions import (
    find_regex_matches,
    max_preceding_ends,
    replace_spans,
)
from floodmark.llm.frames import apply_corpus_settings, refresh_n_chars
from floodmark.llm.pii_labelers import (
    RULE_BASED_PII_TYPES,
    VOTED_PII_TYPES,
    RuleBasedPiiType,
    VotedPiiType,
)
from floodmark.llm.weak_supervision import SpanClassifier, train_classifier

PII_TYPES = tuple(
    pii_type.name for pii_type in (*RULE_BASED_PII_TYPES, *VOTED_PII_TYPES)
)

_CONTEXT_CHARS = 40

# Binary classifier features used alongside the votes, each defined as (span field, regex to match).
_FEATURES = {
    "announced": ("before", r"[:=]\W{0,2}$"),
    "opens_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
    "ends_clause": ("after", r"""^(?:\z|[.,;)"'\n])"""),
}


@dataclass(frozen=True)
class PiiModel:
    """A PII detector with one span classifier per voted PII type."""

    classifiers: Mapping[str, SpanClassifier]

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated accuracy of each labeler, by PII type."""
        return {
            pii_type.name: dict(
                zip(
                    pii_type.labelers,
                    self.classifiers[pii_type.name].reliabilities.tolist(),
                )
            )
            for pii_type in VOTED_PII_TYPES
        }

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text`` as (start, end, kind, base), with code point offsets, sorted by start.

        Rule-based (``base``) spans are always included, even if they overlap. A voted span is
        dropped if it is contained in another span. A null or empty text has no spans.
        """

        def select_pii_spans(
            pii_type: RuleBasedPiiType | VotedPiiType, candidates: Column
        ) -> Column:
            is_rule_based = isinstance(pii_type, RuleBasedPiiType)
            accepted = F.filter(
                candidates,
                lambda span: (
                    pii_type.is_valid(span.value)
                    if is_rule_based
                    else self._accepts(pii_type, span)
                ),
            )
            return F.transform(
                accepted,
                lambda span: _to_sortable_span(span, pii_type.name, is_rule_based),
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_by_end(max_ends: Column) -> Column:
                return F.filter(
                    spans, lambda span, i: ~span.voted | (span.end > max_ends[i])
                )

            return let(max_preceding_ends(spans), filter_by_end)

        def to_output_span(span: Column) -> Column:
            return span.dropFields("brevity", "voted").withField("base", ~span.voted)

        filtered_spans = let(
            F.sort_array(
                _map_pii_matches(
                    text, (*RULE_BASED_PII_TYPES, *VOTED_PII_TYPES), select_pii_spans
                )
            ),
            drop_nested_spans,
        )
        return F.transform(filtered_spans, to_output_span)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column of ``docs``, preserving all rows, including duplicates."""
        return apply_corpus_settings(docs).withColumn(
            "spans", self.spans(F.col("text"))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a type placeholder such as ``[EMAIL]``, preserving all rows and columns.

        Overlapping spans merge into one placeholder. A null text stays null, and ``n_chars`` is updated to match.
        """
        text = F.col("text")
        redacted = replace_spans(
            text,
            self.spans(text),
            lambda span: F.format_string("[%s]", F.upper(span.kind)),
        )
        return refresh_n_chars(apply_corpus_settings(docs).withColumn("text", redacted))

    def _accepts(self, pii_type: VotedPiiType, span: Column) -> Column:
        classifier = self.classifiers[pii_type.name]
        terms = [
            feature * weight
            for feature, weight in zip(
                _get_votes_and_features(pii_type, span), classifier.weights.tolist()
            )
        ]
        return sum(terms, F.lit(classifier.bias)) > 0


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Train on the labeler votes over all of ``docs``. With no votes, the model falls back to majority voting.

    For each PII type, at most 3 ** (number of labelers) * 2 ** (number of features) counts are
    collected to the driver, a few thousand rows in total.
    """

    def featurize_spans(pii_type: VotedPiiType, candidates: Column) -> Column:
        type_name = F.lit(pii_type.name).alias("kind")
        return F.transform(
            candidates,
            lambda span: F.struct(
                type_name,
                F.array(*_get_votes_and_features(pii_type, span)).alias("evidence"),
            ),
        )

    span_features = apply_corpus_settings(docs).select(
        F.inline(_map_pii_matches(F.col("text"), VOTED_PII_TYPES, featurize_spans))
    )
    evidence_counts = sorted(
        span_features.groupBy("kind", "evidence").count().collect()
    )
    classifiers = {}
    for pii_type in VOTED_PII_TYPES:
        training_rows = [
            [*evidence, count]
            for type_name, evidence, count in evidence_counts
            if type_name == pii_type.name
        ]
        matrix = np.array(training_rows, float).reshape(
            -1, len(pii_type.labelers) + len(_FEATURES) + 1
        )
        votes, features, counts = np.split(matrix, [len(pii_type.labelers), -1], axis=1)
        classifiers[pii_type.name] = train_classifier(votes, features, counts.ravel())
    return PiiModel(classifiers)


def _map_pii_matches(
    text: Column,
    pii_types: Sequence[RuleBasedPiiType | VotedPiiType],
    map_fn: Callable[..., Column],
) -> Column:
    """Apply ``map_fn`` to each PII type's matches and concatenate the results. Shared prefilters run only once."""
    results = []
    for prefilter in dict.fromkeys(pii_type.needs for pii_type in pii_types):
        mapped = [
            map_fn(pii_type, find_regex_matches(text, pii_type.pattern, _CONTEXT_CHARS))
            for pii_type in pii_types
            if pii_type.needs == prefilter
        ]
        results.append(
            F.when(
                text.rlike(prefilter) if prefilter else text.isNotNull(),
                _concat_non_null_arrays(mapped),
            )
        )
    return _concat_non_null_arrays(results)


def _concat_non_null_arrays(arrays: Sequence[Column]) -> Column:
    return F.flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _get_votes_and_features(pii_type: VotedPiiType, span: Column) -> list[Column]:
    features = [
        span[field].rlike(pattern).cast("int") for field, pattern in _FEATURES.values()
    ]
    return [*(labeler(span) for labeler in pii_type.labelers.values()), *features]


def _to_sortable_span(span: Column, type_name: str, is_rule_based: bool) -> Column:
    """Build a span struct that sorts by start, then longest first, then rule-based before voted."""
    return F.struct(
        span.start.alias("start"),
        (span.start - span.end).alias("brevity"),
        F.lit(not is_rule_based).alias("voted"),
        span.end.alias("end"),
        F.lit(type_name).alias("kind"),
    )
