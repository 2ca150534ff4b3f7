"""Train the boosted-tree classifier for candidate spans and calibrate a threshold for each PII kind."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    floor,
    inline,
    lit,
    pmod,
    xxhash64,
)

from fareloom.llm.pii import PiiDetector, SplitNode, Tree
from fareloom.llm.pii_candidates import PII_KINDS, find_candidates
from fareloom.llm.pii_examples import generate_annotated_examples
from fareloom.llm.runtime import store

_THRESHOLD_STEPS = 100


def fit_detector(
    annotated: DataFrame,
    num_trees: int = 16,
    max_depth: int = 6,
    false_positive_cost: float = 2.0,
    seed: int = 0,
) -> PiiDetector:
    """Train a detector from all rows of ``text`` and their ground-truth ``spans`` (kind, start, end).

    A candidate is labeled positive if it exactly matches a ground-truth span. Three quarters of the texts are used
    for training. The rest are held out to select the minimum-cost threshold for each kind, where a false negative
    costs 1 and a false positive costs ``false_positive_cost``.
    """
    texts = store(
        annotated.select("text", "spans").dropna(subset="text"), "annotated-texts"
    )
    is_exact_match = exists(
        "spans",
        lambda true_span: (true_span.kind == col("kind"))
        & (true_span.start == col("start"))
        & (true_span.end == col("end")),
    )
    examples = store(
        texts.select("*", inline(find_candidates(col("text")))).select(
            "kind",
            "is_base",
            "features",
            coalesce(is_exact_match, lit(False)).cast("int").alias("label"),
            (pmod(xxhash64(lit(seed), "text"), lit(4)) == 0).alias("held_out"),
        ),
        "span-examples",
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=3,
        seed=seed,
    )
    model = classifier.fit(
        examples.filter("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
    )
    ensemble = tuple(
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), weight)
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    )

    probability_bucket = floor(
        PiiDetector(ensemble, {}).probability(col("features")) * _THRESHOLD_STEPS
    ).alias("step")
    calibration_examples = examples.filter(col("held_out") & ~col("is_base"))
    histogram = (
        calibration_examples.select("kind", probability_bucket, "label")
        .groupBy("kind", "step", "label")
        .count()
        .collect()
    )
    thresholds = {
        kind: _select_min_cost_threshold(
            [row for row in histogram if row.kind == kind], false_positive_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(ensemble, thresholds)


@cache
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on the built-in synthetic examples, cached per session."""
    return fit_detector(generate_annotated_examples(spark))


def _parse_tree(lines: Iterator[str], weight: float) -> Tree:
    """Parse a tree from Spark ML debug string lines: 'If (feature 3 <= 0.5)', 'Else (...)' or 'Predict: 0.2'."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return weight * float(tokens[1])
    left_subtree = _parse_tree(lines, weight)
    next(lines)
    return SplitNode(
        int(tokens[2]), float(tokens[4]), left_subtree, _parse_tree(lines, weight)
    )


def _select_min_cost_threshold(
    histogram: Sequence[Row], false_positive_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, choosing the middle one on ties."""

    def compute_cost(step: int) -> float:
        misclassified = (row for row in histogram if (row.step >= step) != row.label)
        return sum(
            row["count"] * (1 if row.label else false_positive_cost)
            for row in misclassified
        )

    costs = {step: compute_cost(step) for step in range(1, _THRESHOLD_STEPS)}
    min_cost_steps = [step for step in costs if costs[step] == min(costs.values())]
    return min_cost_steps[len(min_cost_steps) // 2] / _THRESHOLD_STEPS
