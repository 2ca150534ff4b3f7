"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Candidate generation, features and trees are all row-level SQL expressions. Texts are read once, with
no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    create_map,
    element_at,
    exp,
    expr,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from fareloom.llm.expressions import between, encode_utf32, let, prefix_scan
from fareloom.llm.pii_candidates import find_candidates


class SplitNode(NamedTuple):
    feature: int
    at_most: float
    below: "Tree"
    above: "Tree"


Tree = SplitNode | float


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier for candidate spans, with a probability threshold per PII kind.

    Methods return column expressions, so duplicate rows get identical results, and other columns and
    empty tables need no special handling. Long texts are searched without truncation.
    """

    trees: tuple[Tree, ...]
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        margin = expr(f"features -> {' + '.join(map(_tree_to_sql, self.trees))}")
        return 1 / (
            1 + exp(-2 * call_function("transform", array(features), margin)[0])
        )

    def spans(self, text: Column) -> Column:
        """Return the spans to redact, sorted by start.

        Each span has kind, start, end (in code points, exclusive), is_base and probability. Base spans are always
        kept. Other spans are kept if they meet their kind's threshold and are not nested in another accepted span;
        for identical ranges, the higher probability is kept. A null or empty text has no spans.
        """
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        scored = transform(
            find_candidates(coalesce(text, lit(""))),
            lambda span: span.withField(
                "probability", self.probability(span.features)
            ).dropFields("features"),
        )
        accepted = F.filter(
            scored,
            lambda span: span.is_base | (span.probability >= thresholds[span.kind]),
        )
        sortable_spans = transform(
            accepted,
            lambda span: struct(
                span.start,
                -span.end,
                ~span.is_base,
                -span.probability,
                span.alias("span"),
            ),
        )
        return let(sort_array(sortable_spans)["span"], _drop_nested_spans)

    def redacted(self, text: Column) -> Column:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag. Nulls are preserved."""
        return let(
            self.spans(text),
            lambda spans: when(
                size(spans) > 0, _replace_spans_with_tags(text, spans)
            ).otherwise(text),
        )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span (sorted by start), followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda max_end, end: greatest(max_end, end))


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(spans, lambda span, i: span.is_base | (span.end > max_ends[i]))

    return let(_running_max_end(spans), filter_spans)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column, code_points: Column) -> Column:
        def concat_gap_and_tag(span: Column, i: Column) -> Column:
            tag = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= max_ends[i],
                concat(between(code_points, max_ends[i], span.start), tag),
            )

        suffix = between(code_points, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, concat_gap_and_tag), ""), suffix)

    return let(
        _running_max_end(spans),
        lambda max_ends: let(
            encode_utf32(text),
            lambda code_points: build_redacted_text(max_ends, code_points),
        ),
    )


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    return f"if(features[{tree.feature}] <= {tree.at_most!r}D, {_tree_to_sql(tree.below)}, {_tree_to_sql(tree.above)})"
