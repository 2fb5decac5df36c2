"""Detect and redact personal data (PII).

Strict patterns handle the unambiguous cases. For the rest, high-recall generators produce overlapping candidates,
boosted trees score each on its format and context, and a calibrated threshold per kind selects what is redacted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcensus.llm.frames import text_or_empty, sample_by_hash, with_derived_columns
from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.boosting import (
    ObliviousTrees,
    find_best_threshold,
    fit_calibration,
    fit_trees,
)
from shelfcensus.llm.kernels.pu_learning import sigmoid
from shelfcensus.llm.kernels.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    candidates,
    find_candidate_lines,
)
from shelfcensus.llm.kernels.words import Batches

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_FINDING_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_EXAMPLE_TYPE = pa.struct(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float32()),
        "label": pa.bool_(),
    }
)

ScoredSpan = tuple[Span, float | None]


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, their calibration slope and intercept, and a redaction threshold per kind."""

    trees: ObliviousTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _iter_candidates(
    lines: list[tuple[int, str]],
) -> Iterator[tuple[Span, list[float]]]:
    return (
        (_shift_span(span, offset), features)
        for offset, line in lines
        for span, features in candidates(line)
    )


def _label_candidates(batches: Batches) -> Batches:
    for batch in words.split_batches(batches):
        examples = []
        for row in batch.to_pylist():
            annotated_spans = {
                Span(*map(span.get, Span._fields))
                for span in row["spans"] or ()
                if span
            }
            for span, features in _iter_candidates(
                list(find_candidate_lines(row["text"]))
            ):
                examples.append(
                    (
                        row["draw"],
                        span.kind,
                        np.array(features, np.float32),
                        span in annotated_spans,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(examples, _EXAMPLE_TYPE))


def train_span_model(
    annotated: DataFrame, max_candidates: int = 20_000, false_negative_cost: float = 2.0
) -> SpanModel | None:
    """Train a personal data classifier for candidate spans on ``annotated`` (text, spans of kind, start and end).

    Collects at most ``max_candidates`` candidates from the texts with the smallest hashes. Two thirds of the texts
    are used to fit the trees; the rest are held out for calibration and threshold tuning, where
    ``false_negative_cost`` is the cost of a false negative relative to a false positive.
    Null texts and spans are treated as empty. Returns None if there are no training examples.
    """
    texts = sample_by_hash(
        annotated.select(text_or_empty().alias("text"), "spans"), max_candidates, "text"
    )
    examples = texts.mapInArrow(_label_candidates, from_arrow_type(_EXAMPLE_TYPE))
    sample = examples.orderBy(*examples.columns).limit(max_candidates).toArrow()
    sample_hashes, kinds, features, labels = (
        column.to_numpy() for column in sample.columns
    )
    held_out = sample_hashes % 3 == 0
    if held_out.all():
        return None
    features = np.stack(features)
    trees = fit_trees(features[~held_out], labels[~held_out])
    kinds, features, labels = kinds[held_out], features[held_out], labels[held_out]
    calibration = fit_calibration(trees.margins(features), labels)
    probabilities = SpanModel(trees, calibration, {}).probabilities(features)
    thresholds = {
        kind: find_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _select_spans(
    text: str, base_spans: list[Span], accepted: list[ScoredSpan]
) -> list[ScoredSpan]:
    """Return the base spans plus each accepted span that covers a letter or digit outside them.

    Accepted spans are added greedily by descending probability, skipping any that overlap a previously
    added one or a base span of the same kind.
    """
    base_kind_masks = np.zeros(len(text), np.uint8)
    covered = np.zeros(len(text), bool)
    for span in base_spans:
        base_kind_masks[span.start : span.end] |= 1 << KINDS.index(span.kind)
    selected: list[ScoredSpan] = [(span, None) for span in base_spans]
    for span, probability in sorted(
        accepted, key=lambda scored: (-scored[1], scored[0])
    ):
        span_slice = slice(span.start, span.end)
        adds_coverage = any(
            char.isalnum() and not mask
            for char, mask in zip(text[span_slice], base_kind_masks[span_slice])
        )
        if adds_coverage and not (
            covered[span_slice].any()
            or (base_kind_masks[span_slice] & 1 << KINDS.index(span.kind)).any()
        ):
            covered[span_slice] = True
            selected.append((span, probability))
    return sorted(
        selected, key=lambda scored: (scored[0].start, KINDS.index(scored[0].kind))
    )


def _redact_spans(text: str, spans: list[ScoredSpan]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _detect_and_redact(column: pa.Array, model: SpanModel | None) -> pa.Array:
    """Return the spans and redacted text for each input text, or null where no spans are found."""
    rows = np.flatnonzero(pc.match_substring_regex(column, PREFILTER_PATTERN))
    texts = dict(zip(rows, column.take(rows).to_pylist()))
    lines = {row: list(find_candidate_lines(text)) for row, text in texts.items()}
    accepted: dict[int, list[ScoredSpan]] = {row: [] for row in rows}
    candidate_spans = (
        [
            (row, *candidate)
            for row in rows
            for candidate in _iter_candidates(lines[row])
        ]
        if model
        else []
    )
    if candidate_spans:
        probabilities = model.probabilities(
            np.array([features for _, _, features in candidate_spans], np.float32)
        )
        for (row, span, _), probability in zip(candidate_spans, probabilities):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((span, probability))

    findings: list[tuple | None] = [None] * len(column)
    for row, text in texts.items():
        base_spans = [
            _shift_span(span, offset)
            for offset, line in lines[row]
            for span in find_base_spans(line)
        ]
        if spans := _select_spans(text, base_spans, accepted[row]):
            findings[row] = (
                [(*span, probability) for span, probability in spans],
                _redact_spans(text, spans),
            )
    return pa.array(findings, _FINDING_TYPE)


def redact_personal_data(documents: DataFrame, model: SpanModel | None) -> DataFrame:
    """Scan each ``text`` in full for personal data, and add or replace the ``spans`` and ``redacted`` columns.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's ``probability``,
    which is null for strict pattern matches. Strict matches are always kept, even if they overlap, and are the only
    spans when ``model`` is None. Spans are ordered by start and kind; overlapping spans merge into one ``<KIND>``.

    Every row is kept, ids are ignored, identical texts get identical results, and empty input returns no rows.
    Null and empty texts have no spans and are unchanged. Running time is linear in text length.
    """

    @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
    def redact_udf(texts: pa.Array) -> pa.Array:
        return words.apply_in_batches(
            lambda batch: _detect_and_redact(batch, model), texts
        )

    return with_derived_columns(
        documents,
        redact_udf(text_or_empty()),
        lambda finding: {
            "spans": F.coalesce(finding.spans, F.array()),
            "redacted": F.coalesce(finding.redacted, "text"),
        },
    )
