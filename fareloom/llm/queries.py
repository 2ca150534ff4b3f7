"""Queries that run the operators on the full tables of a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from fareloom.llm import extraction, mixing, packing, repeats, search, toxicity
from fareloom.llm.jaccard import JaccardJoin
from fareloom.llm.pii_candidates import PII_KINDS
from fareloom.llm.pii_training import default_detector
from fareloom.llm.tables import read_corpus_table
from fareloom.llm.tokenizing import WORKING_BYTES
from fareloom.llm.toxicity_training import fit_toxicity

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
END_OF_DOCUMENT = 1


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated 'kind:start:end' entries, sorted by kind and then by start."""
    entries = transform(
        spans,
        lambda span: struct(
            array_position(lit(list(PII_KINDS)), span.kind),
            span.start,
            concat_ws(":", span.kind, span.start, span.end).alias("entry"),
        ),
    )
    return array_join(sort_array(entries)["entry"], ",")


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its base spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", default_detector(spark).spans(col("text")).alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    return detections.select(
        "doc_id",
        *(_count_spans(kind, base_spans) for kind in ("email", "ip", "card", "phone")),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every fiftieth vector by quantized inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", search.quantize(col("embedding"), 256))
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extraction.extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin.of(read_corpus_table(spark, data_dir, "documents")).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and return per-document removal counts and a digest of the remaining text."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Flag the third of document ids whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score(col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def packing_layout(docs: DataFrame, working_bytes: int = WORKING_BYTES) -> DataFrame:
    """Return each piece's position in the packed 4096-token sequences, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, END_OF_DOCUMENT, working_bytes=working_bytes
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
