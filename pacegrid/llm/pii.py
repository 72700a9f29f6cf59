"""PII detection with weak supervision, using Spark built-in functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on
each or abstain. The votes are treated as noisy: expectation-maximisation estimates each function's
reliability from their agreement over the whole corpus (Ratner et al., "Data programming", 2016).
The posteriors are soft labels for a logistic classifier on the votes and the span's shape features,
which makes the final prediction.

Candidates are stored in an array column on their document's row. Training needs only the frequency
of each combination of signals: Spark aggregates these over all candidates, giving at most 96 x 64
rows per PII type regardless of corpus size.
"""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.columns import evaluate_once, prefix_scan, text_or_empty
from pacegrid.llm.fitting import fit_logistic, sigmoid
from pacegrid.llm.pii_kinds import (
    IMPERSONAL_CUES,
    PII_TYPES,
    PiiType,
    build_alternation,
)
from pacegrid.storage import materialize

LABELING_FUNCTIONS = (
    "canonical",
    "check",
    "known",
    "harmless",
    "cue",
    "impersonal_cue",
)
SHAPE_FEATURES = ("long", "digits", "capitals", "separators", "glued", "assigned")

# Prior accuracy of each labeling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 10

_CONTEXT_CHARACTERS = 32
_CUT, _NOT_A_CUT = "\x01", "\x02"


def _apply_labeling_functions(
    pii_type: PiiType, value: Column, before: Column
) -> list[Column]:
    """Return the vote of each of ``LABELING_FUNCTIONS``: 1 for PII, -1 against, 0 to abstain."""

    def vote(column: Column, pattern: str | None, label: int) -> Column:
        return column.rlike(pattern).cast("int") * label if pattern else F.lit(0)

    def build_cue_pattern(words: str) -> str:
        return rf"(?iU)(?<!\p{{L}}){build_alternation(words)}\b(\W+\w+){{0,2}}\W*$"

    return [
        vote(value, pii_type.canonical, 1),
        F.when(pii_type.check(value), 1).otherwise(-1) if pii_type.check else F.lit(0),
        vote(value, pii_type.known, 1),
        vote(value, pii_type.harmless, -1),
        vote(before, build_cue_pattern(pii_type.cues), 1),
        vote(before, build_cue_pattern(IMPERSONAL_CUES), -1),
    ]


def _extract_shape_features(
    value: Column, before: Column, after: Column
) -> list[Column]:
    """Return a 0/1 column for each of ``SHAPE_FEATURES``."""
    flags = [
        F.length(value) >= 16,
        value.rlike("[0-9]"),
        value.rlike(r"\p{Lu}"),
        value.rlike("[ ().-]"),
        before.rlike(r"[\w/]\z") | after.rlike(r"[\w/]"),
        before.rlike(r"""[:=][ "']*\z"""),
    ]
    return [flag.cast("int") for flag in flags]


def _find_matches(text: Column, pii_type: PiiType) -> Column:
    """Return the leftmost matches of one PII type, with their offsets, context and votes."""
    # Spark does not expose match offsets, so split around the matches and sum the segment lengths.
    segments = F.split(
        F.regexp_replace(text, pii_type.pattern, f"{_CUT}$0{_CUT}"), _CUT
    )

    def build_match(segments: Column, ends: Column, index: Column) -> Column:
        value = segments[index]
        before = F.right(segments[index - 1], F.lit(_CONTEXT_CHARACTERS))
        return F.struct(
            F.lit(PII_TYPES.index(pii_type)).alias("kind"),
            ends[index - 1].alias("start"),
            ends[index].alias("end"),
            value.alias("value"),
            before.alias("before"),
            F.left(segments[index + 1], F.lit(1)).alias("after"),
            F.array(*_apply_labeling_functions(pii_type, value, before)).alias("votes"),
        )

    def locate_matches(segments: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i % 2 == 1
        )
        ends = prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)), operator.add
        )
        return evaluate_once(
            ends,
            lambda ends: F.transform(
                match_indices, lambda i: build_match(segments, ends, i)
            ),
        )

    return evaluate_once(segments, locate_matches)


def extract_candidates(text: Column | str) -> Column:
    """Extract candidate spans as structs of ``kind``, ``start``, ``end`` and ``signals``.

    ``kind`` is an index into ``PII_TYPES``. ``signals`` holds the votes, then the shape features,
    then a constant 1 for the intercept.
    """

    def find_triggered_matches(text: Column, trigger: str) -> Column:
        type_matches = (
            _find_matches(text, pii_type)
            for pii_type in PII_TYPES
            if pii_type.trigger == trigger
        )
        return F.when(text.rlike(trigger), F.concat(*type_matches)).otherwise(F.array())

    def with_signals(match: Column) -> Column:
        shape = _extract_shape_features(match["value"], match["before"], match["after"])
        signals = F.concat(match["votes"], F.array(*shape, F.lit(1))).cast(
            "array<tinyint>"
        )
        span_fields = (match[field].alias(field) for field in ("kind", "start", "end"))
        return F.struct(*span_fields, signals.alias("signals"))

    triggers = dict.fromkeys(pii_type.trigger for pii_type in PII_TYPES)
    sanitized = F.replace(text_or_empty(text), F.lit(_CUT), F.lit(_NOT_A_CUT))
    matches = evaluate_once(
        sanitized,
        lambda text: F.concat(*(find_triggered_matches(text, t) for t in triggers)),
    )
    return F.transform(matches, with_signals)


def _posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the probability of PII, assuming a uniform prior and independent labeling errors."""
    return sigmoid(votes @ np.log(reliability / (1 - reliability)))


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeling function's accuracy with EM, ignoring abstentions.

    ``counts`` gives the frequency of each row of ``votes``.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(iterations):
        expected_pii = counts * _posterior(votes, reliability)
        correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (votes < 0)
        estimate = (correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability = estimate.clip(0.5, 0.999)
    return reliability


@dataclass(frozen=True)
class SpanClassifier:
    """Labeling function reliabilities and logistic regression coefficients for each PII type."""

    reliabilities: dict[str, dict[str, float]]
    coefficients: list[list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate from ``extract_candidates`` is PII."""
        coefficients = F.lit(self.coefficients)[candidate["kind"]]
        terms = F.zip_with(
            candidate["signals"], coefficients, lambda value, weight: value * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )

    def spans(self, candidates: Column, threshold: float = 0.7) -> Column:
        """Return a text's accepted ``candidates``, sorted by start offset and then by PII type.

        Base types are accepted unless they fail their check. Other types need a ``probability`` of
        at least ``threshold``, and are dropped if nested inside another span.
        """
        is_base = F.lit([pii_type.base for pii_type in PII_TYPES])

        def classify(candidate: Column) -> Column:
            base = is_base[candidate["kind"]]
            probability = self.probability(candidate)
            passes_check = candidate["signals"][LABELING_FUNCTIONS.index("check")] >= 0
            sortable_span = F.struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("minus_end"),
                candidate["kind"].alias("kind"),
                probability.alias("probability"),
            )
            return F.when(
                F.when(base, passes_check).otherwise(probability >= threshold),
                sortable_span,
            )

        def drop_nested(spans: Column) -> Column:
            def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
                return (
                    is_base[span["kind"]]
                    | (index == 0)
                    | (max_ends[index] > F.get(max_ends, index - 1))
                )

            ends = F.transform(spans, lambda span: -span["minus_end"])
            return evaluate_once(
                prefix_scan(ends, F.greatest),
                lambda max_ends: F.filter(
                    spans, lambda span, i: should_keep(max_ends, span, i)
                ),
            )

        def format_span(span: Column) -> Column:
            output_span = F.struct(
                F.lit([pii_type.name for pii_type in PII_TYPES])[span["kind"]].alias(
                    "kind"
                ),
                span["start"].alias("start"),
                (-span["minus_end"]).alias("end"),
                is_base[span["kind"]].alias("base"),
                span["probability"].alias("probability"),
            )
            return F.struct(span["start"], span["kind"], output_span.alias("span"))

        accepted = evaluate_once(
            F.sort_array(F.array_compact(F.transform(candidates, classify))),
            drop_nested,
        )
        return F.sort_array(F.transform(accepted, format_span))["span"]


def fit_classifier(
    candidates_df: DataFrame, column: str = "candidates"
) -> SpanClassifier:
    """Estimate reliabilities and train the classifier on an ``extract_candidates`` column."""
    signal_counts = sorted(
        candidates_df.select(F.inline(column))
        .groupBy("kind", "signals")
        .count()
        .collect()
    )
    # Add pseudo-observations where each labeling function votes alone, so that its weight is
    # defined for any corpus.
    pseudo_rows = np.eye(
        len(LABELING_FUNCTIONS), len(LABELING_FUNCTIONS) + len(SHAPE_FEATURES)
    )
    pseudo_rows = np.column_stack(
        [np.vstack([pseudo_rows, -pseudo_rows]), np.ones(2 * len(LABELING_FUNCTIONS))]
    )
    reliabilities, coefficients = {}, []
    for type_index, pii_type in enumerate(PII_TYPES):
        type_rows = [row for row in signal_counts if row["kind"] == type_index]
        signals = np.vstack([pseudo_rows, *(row["signals"] for row in type_rows)])
        counts = np.r_[np.ones(len(pseudo_rows)), [row["count"] for row in type_rows]]
        votes = signals[:, : len(LABELING_FUNCTIONS)]
        reliability = estimate_reliability(votes, counts)
        weights = fit_logistic(
            signals, _posterior(votes, reliability), counts, ridge=0.05
        )
        reliabilities[pii_type.name] = dict(
            zip(LABELING_FUNCTIONS, reliability.tolist())
        )
        coefficients.append(weights.tolist())
    return SpanClassifier(reliabilities, coefficients)


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and PII ``spans``, using a classifier fitted on the same documents.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``base`` flag and
    a ``probability``. Texts are read once, without truncation; null and empty texts have no spans.
    Rows are scored independently, so null and duplicate ids are preserved. Other columns are
    ignored, and empty input gives an empty result.
    """
    candidates_df = materialize(
        docs.select(id_column, extract_candidates(text_column)).toDF("id", "candidates")
    )
    spans = fit_classifier(candidates_df).spans(F.col("candidates"), threshold)
    return candidates_df.select(F.col("id").alias(id_column), spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans share one placeholder."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = span["start"] - max_ends[index]
            preceding_text = F.array_join(
                F.slice(characters, max_ends[index] + 1, gap), ""
            )
            return F.when(
                gap >= 0, F.concat(preceding_text, F.lit("["), span["kind"], F.lit("]"))
            )

        tail = F.slice(characters, F.array_max(max_ends) + 1, F.size(characters))
        return F.array_join(F.concat(F.transform(spans, build_segment), tail), "")

    max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    redacted = evaluate_once(
        F.split(text, ""),
        lambda chars: evaluate_once(max_ends, lambda ends: replace_spans(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
