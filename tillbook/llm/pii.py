"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns match the unambiguous cases. Loose patterns generate many more candidates, such as
obfuscated emails, national phone numbers and mistyped card numbers, which boosted trees classify by
format and context. Detection, scoring and redaction run as a single projection of built-in
functions, without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column, unique_column_name
from tillbook.llm import boosting
from tillbook.llm.expressions import let, prefix_scan
from tillbook.llm.pii_candidates import KINDS, find_candidates

_NUM_FOLDS = 3
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def train_detector(
    examples: DataFrame, precision: float = 0.97, max_candidates: int = 30_000
) -> PiiDetector:
    """Train a detector on `text` annotated with `spans` (`kind`, `start`, `end`).

    Up to `max_candidates` loose candidates are sampled by hash and collected to the driver. Two
    thirds are used to fit the trees. The rest are held out to calibrate the scores and set each
    kind's threshold to the lowest probability, at least 0.5, that achieves `precision`. A kind that
    cannot achieve it uses only its strict pattern.
    """
    span = F.col("span")
    is_annotated = F.exists(
        "spans",
        lambda annotation: (annotation["kind"] == span["kind"])
        & (annotation["start"] == span["start"])
        & (annotation["end"] == span["end"]),
    )
    candidates_df = (
        examples.select(
            "text",
            "spans",
            F.explode_outer(find_candidates(F.col("text"))).alias("span"),
        )
        .filter(~span["strict"])
        .select(
            F.xxhash64("text").alias("lot"),
            "span.kind",
            "span.features",
            is_annotated.eqNullSafe(True).alias("label"),
        )
    )
    if not (rows := candidates_df.orderBy(*candidates_df.columns).take(max_candidates)):
        return PiiDetector([0.0], 0.0, 0.0, {})
    text_hashes, kinds, features, labels = map(np.array, zip(*rows))
    held_out = text_hashes % _NUM_FOLDS == 0
    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    kinds, labels = kinds[held_out], labels[held_out]
    margin = boosting.predict_margins(trees, features[held_out])
    slope, intercept = boosting.fit_platt_scaling(margin, labels)
    probs = boosting.sigmoid(slope * margin + intercept)
    thresholds = {
        k: _find_precision_threshold(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return PiiDetector(
        trees, slope, intercept, {k: t for k, t in thresholds.items() if t}
    )


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, into: str = "spans"
) -> DataFrame:
    """Add an array column `into` of PII spans in `text` (`kind`, `start`, `end`, `strict`, `score`).

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in
    `KINDS` order, and may overlap. Strict spans are always kept and score 1. A loose span is kept
    if its score meets its kind's threshold and no other span contains it. For identical ranges, the
    higher score wins.

    Null or empty text yields no spans, and long text is not truncated. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. An existing
    `into` column is overwritten, and all other columns pass through.
    """
    margin_sql = boosting.margin_sql(detector.trees, "span.features")
    score_sql = f"1 / (1 + exp(-({detector.slope!r}D * ({margin_sql}) + {detector.intercept!r}D)))"
    predicates = [
        f"span.kind = '{k}' AND span.score >= {t!r}D"
        for k, t in detector.thresholds.items()
    ]
    candidates_col = unique_column_name("proposed", docs)
    accepted_sql = f"""filter(
        transform({candidates_col}, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'strict', span.strict,
            'score', IF(span.strict, 1D, {score_sql}))),
        span -> {" OR ".join(["span.strict", *predicates])})"""
    return (
        docs.withColumn(candidates_col, find_candidates(F.col("text")))
        .withColumn(into, _drop_contained_spans(F.expr(accepted_sql)))
        .drop(candidates_col)
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact the spans that `find_personal_data` detects in `text`. Other rows are unchanged."""
    spans_col = unique_column_name("spans", docs)
    detected_df = find_personal_data(docs, detector, spans_col)
    return detected_df.withColumn("text", redact_spans("text", spans_col)).drop(
        spans_col
    )


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span in the text with a tag such as `<EMAIL>`. Overlapping spans share one tag.

    If the text has any spans, its invalid UTF-8 bytes become U+FFFD.
    """
    text, spans = as_column(text), as_column(spans)

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    utf32 = F.encode(text, "UTF-32")
    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        utf32, lambda encoded: let(max_ends, lambda ends: replace_spans(encoded, ends))
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _drop_contained_spans(spans: Column) -> Column:
    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["strict"]
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_end)

    def get_kind_rank(span: Column) -> Column:
        return F.array_position(F.lit(list(KINDS)), span["kind"])

    sorted_spans = _sort_spans(
        spans, lambda s: [s["start"], -s["end"], ~s["strict"], -s["score"]]
    )
    return _sort_spans(
        let(sorted_spans, drop_contained), lambda s: [s["start"], get_kind_rank(s)]
    )


def _sort_spans(spans: Column, key) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    return F.sort_array(keyed)["span"]


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    for threshold in (0.5, *np.unique(probs[probs > 0.5]).tolist()):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return None
