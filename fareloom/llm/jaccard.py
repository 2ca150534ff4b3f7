"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle ordering, and with it every set, is partitioned into fragments. Fragments are processed
independently and their partial counts are summed in three stages:

1. Count the shingles unique to each set in the leading fragments. Most sets have too many to match and are pruned.
2. Count shingle frequencies in all fragments of the remaining sets, and generate candidate pairs from the rarest.
3. Count each pair's overlap per fragment, and check the total against the threshold.

Identical sets are deduplicated to one representative after the first stage. For connected components, sets are
first compared only with the hub (the most central set) of each of their rare shingles. This connects a cluster of
near-duplicates in a linear number of comparisons, and the full search then covers only unconnected pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_prepend,
    arrays_zip,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from fareloom.llm import shingles
from fareloom.llm.components import connected_components
from fareloom.llm.runtime import (
    broadcast_if_small,
    hash_bucket,
    fits_broadcast,
    lookup,
    store,
)
from fareloom.sources.storage import temporary_tables

_SETS_PER_CELL = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for finding documents with similar shingle sets.

    A set holds the distinct n-grams of ``width`` words, split on ASCII whitespace with A-Z lowercased. Shorter
    texts produce one shingle, and long texts are not truncated. Null or blank texts have no shingles and match
    nothing. The threshold is inclusive. Rows with the same id are treated as one document, using the set with
    the smallest digest if their texts differ. Rows with a null id are excluded. Other columns are ignored, and
    empty input gives empty results.
    """

    threshold: Fraction
    documents: DataFrame
    representatives: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, threshold: float = 0.8, width: int = 5, fragments: int = 4
    ) -> "JaccardJoin":
        """Build the join from ``docs`` (doc_id, text), counting overlaps in ``fragments`` vertical partitions."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")

        # Checking 1.5x the fraction of shingles a matching set can leave unshared prunes nearly all dissimilar sets.
        leading_fraction = min(1.0, max(0.05, 1.5 * (1 - threshold)))
        summaries = store(
            shingles.summarize_sets(texts, width, leading_fraction), "set-summaries"
        )
        max_overlap = col("size") - coalesce(
            when(col("rows") == 1, col("private")), lit(0)
        )
        is_candidate = (col("size") > 0) & (
            max_overlap * ratio.denominator >= col("size") * ratio.numerator
        )
        documents = store(
            summaries.groupBy("doc_id")
            .agg(
                F.min("digest").alias("digest"),
                min_by("size", "digest").alias("size"),
                count("*").alias("rows"),
            )
            .join(
                shingles.count_unshared_shingles(summaries, leading_fraction),
                "doc_id",
                "left",
            )
            .select("doc_id", "size", "digest", "rows", is_candidate.alias("may_link")),
            "set-sizes",
        )
        classes = (
            documents.filter("may_link")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        representatives = store(classes, "representatives")
        sets = shingles.rank_sets(
            texts, broadcast_if_small(representatives), width, ratio, fragments
        )
        return cls(ratio, documents, representatives, store(sets, "ranked-sets"))

    def membership(self) -> DataFrame:
        """Return doc_id, n_shingles and class_id, the smallest doc_id with an identical shingle set."""
        return self._per_document(
            self.representatives.select("digest", col("doc_id").alias("class_id")),
            "class_id",
        )

    def links(self) -> DataFrame:
        """Return one row per matching pair of equivalence classes: left_id, right_id, overlap and jaccard."""
        return self._links_among(
            self._pairs_across(self.sets.withColumn("root", col("doc_id")))
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id, the smallest doc_id in the connected component."""
        pairs = self._pairs_with_hubs()
        roots = connected_components(
            self._links_among(pairs).select("left_id", "right_id"), pairs.count()
        )
        pairs = self._pairs_across(_attach_roots(self.sets, roots))
        if cross_pair_count := pairs.count():
            cross_edges = self._links_among(pairs).select("left_id", "right_id")
            roots = connected_components(
                roots.union(cross_edges), roots.count() + cross_pair_count
            )
        classes = _attach_roots(self.representatives, roots).select(
            "digest", col("root").alias("component_id")
        )
        return self._per_document(classes, "component_id")

    def _per_document(self, classes: DataFrame, label: str) -> DataFrame:
        return self.documents.join(lookup(classes, "classes"), "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(label, "doc_id").alias(label),
        )

    def _suffices(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for sets of ``size`` and ``other_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (col("size") + col("other_size")) * numerator
        )

    def _may_meet(self) -> Column:
        """Positional filter: check whether two sets can match if this is their rarest shared shingle."""
        return self._suffices(least("remaining", "other_remaining"))

    def _pairs_with_hubs(self) -> DataFrame:
        postings = _build_prefix_postings(self.sets)
        hubs = postings.groupBy("shingle").agg(
            _hub_columns("doc_id", "size", "remaining"), _varies("previous")
        )
        hubs = lookup(
            _add_other_prefix(
                hubs.filter("previous_varies").select("shingle", "hub.*"), "shingle"
            ),
            "hubs",
        )
        return _distinct_pairs(postings.join(hubs, "shingle").filter(self._may_meet()))

    def _pairs_across(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets with different roots that pass the pruning filters.

        For each shingle, only sets outside the hub's component probe for candidates. Candidates are bucketed
        into cells of equal-sized sets, which limits the work per task and lets the overlap bound prune whole cells.
        """
        postings = _build_prefix_postings(sets, "root")
        num_buckets = ceil(count("*") / _SETS_PER_CELL).alias("parts")
        cross_component_shingles = (
            postings.groupBy("shingle")
            .agg(
                _hub_columns("root"), _varies("previous"), _varies("root"), num_buckets
            )
            .filter(col("previous_varies") & col("root_varies"))
            .select("shingle", col("hub.root").alias("hub_root"), "parts")
        )
        bucketed_postings = store(
            postings.join(lookup(cross_component_shingles, "mixed-shingles"), "shingle")
            .join(self.sets.select("doc_id", "private", "sketch"), "doc_id")
            .withColumn("part", hash_bucket(col("parts"), "doc_id")),
            "contested",
        )
        cell_keys = ["shingle", "other_size", "other_part"]
        candidates = _add_other_prefix(bucketed_postings, "shingle")
        cells = lookup(
            candidates.groupBy(cell_keys).agg(
                F.max("other_remaining").alias("other_remaining")
            ),
            "cells",
        )
        probes = (
            bucketed_postings.filter(col("root") != col("hub_root"))
            .join(cells, "shingle")
            .filter(self._may_meet())
        )

        # Each differing sketch bit implies at least one shingle in the symmetric difference of the two sets.
        xor_words = (
            expr(f"sketch[{word}] ^ other_sketch[{word}]")
            for word in range(shingles.SKETCH_WORDS)
        )
        min_difference = sum(
            map(bit_count, xor_words), col("private") + col("other_private")
        )
        return _distinct_pairs(
            probes.drop("other_remaining")
            .join(candidates, cell_keys)
            .filter(
                (col("root") != col("other_root"))
                & (col("previous") != col("other_previous"))
            )
            .filter(
                self._may_meet()
                & self._suffices((col("size") + col("other_size") - min_difference) / 2)
            )
        )

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        can_broadcast = fits_broadcast(pairs)

        def explode_segments(id_col: str, *output_cols: str) -> DataFrame:
            doc_ids = pairs.select(col(id_col).alias("doc_id")).distinct()
            sets = self.sets.join(
                broadcast(doc_ids) if can_broadcast else doc_ids, "doc_id", "left_semi"
            )
            return sets.select("doc_id", "size", posexplode("segments")).toDF(
                id_col, *output_cols
            )

        partial_overlaps = (
            pairs.join(
                explode_segments("left_id", "size", "fragment", "segment"), "left_id"
            )
            .join(
                explode_segments("right_id", "other_size", "fragment", "other_segment"),
                ["right_id", "fragment"],
            )
            .withColumn(
                "partial_overlap", size(array_intersect("segment", "other_segment"))
            )
        )
        overlap = col("overlap")
        return (
            partial_overlaps.groupBy("left_id", "right_id", "size", "other_size")
            .agg(F.sum("partial_overlap").alias("overlap"))
            .filter(self._suffices(overlap))
            .withColumn(
                "jaccard", overlap / (col("size") + col("other_size") - overlap)
            )
            .drop("size", "other_size")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each connected component.

    Ties on id are broken by the text that sorts first. Rows with a null id and documents with no words are
    retained. All columns are preserved.
    """
    with temporary_tables(docs.sparkSession):
        jaccard_join = JaccardJoin.of(docs, threshold, width)
        members = jaccard_join.components().join(jaccard_join.documents, "doc_id")
        flagged_docs = members.selectExpr(
            "doc_id", "component_id = doc_id AS stays", "rows"
        )
        duplicates = store(
            flagged_docs.filter("NOT stays OR rows > 1"), "duplicates", lasting=True
        )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        sort_key = struct(isnull("row.text"), "row.text")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(min_by("row", sort_key))
        )
    return deduplicated.select("row.*")


def _attach_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    root_lookup = broadcast_if_small(roots).withColumnRenamed("node", "doc_id")
    return sets.join(root_lookup, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix shingle, with the previous shingle and the shingle count from this position onward.

    Sets with the same previous shingle have already been compared on that shingle. The first shingle of a set
    uses the doc_id as a sentinel for its previous value.
    """
    previous = array_prepend("prefix", col("doc_id"))
    entries = arrays_zip(col("prefix").alias("shingle"), previous.alias("previous"))
    exploded = sets.select(
        "*", posexplode(F.slice(entries, 1, size("prefix"))).alias("place", "entry")
    )
    remaining = col("size") - col("private") - col("place")
    return exploded.select(
        "entry.*", "doc_id", "size", remaining.alias("remaining"), *extra_cols
    )


def _hub_columns(*columns: str) -> Column:
    """Select ``columns`` of the hub: the set with the most remaining (more frequent) shingles, the likeliest match."""
    return min_by(struct(*columns), struct(-col("remaining"), "size", "doc_id")).alias(
        "hub"
    )


def _varies(column: str) -> Column:
    return (F.min(column) != F.max(column)).alias(f"{column}_varies")


def _add_other_prefix(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name != key}
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    id_cols = ("doc_id", "other_doc_id")
    pairs = candidates.select(
        least(*id_cols).alias("left_id"), greatest(*id_cols).alias("right_id")
    )
    return store(pairs.filter(col("left_id") != col("right_id")).distinct(), "pairs")
