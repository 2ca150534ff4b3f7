"""Pipeline from raw documents to a packed training sequence layout, built on the ``fareloom.llm`` operators.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
A null or empty text is never flagged as toxic or duplicate, is left unchanged, has zero weight in the mix and
is packed as a single end-of-text token. Long texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fareloom.llm import jaccard, mixing, queries
from fareloom.llm.pii_training import default_detector
from fareloom.llm.runtime import store
from fareloom.llm.tables import read_corpus_table

# Lower than the standalone packing budget, because earlier stages have already grown the executor heaps.
TOKENIZER_WORKING_BYTES = 40 * 2**20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more, using a text-only model trained on the labels in ``sf_dir``."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Rows with a null id are kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags in every row and recompute ``n_chars``, which is null for a null text."""
    redacted = docs.withColumn("text", default_detector(spark).redacted(col("text")))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target source weights. Upsampled rows keep their id; null counts as a source."""
    return mixing.mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates and rows with a null id, into sequences of 4096 tokens.

    Returns each chunk's position and checksum. To get the token ids, call ``packing.pack`` on chunks that include them.
    """
    return queries.packing_layout(docs, TOKENIZER_WORKING_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
