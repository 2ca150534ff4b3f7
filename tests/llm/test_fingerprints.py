import pytest
import xxhash
from pyspark.sql.functions import col

from fareloom.llm.fingerprints import GEAR, ChunkingConfig, containment, fingerprint
from tests.llm.support import create_corpus_df, generate_random_text
from tests.support import evaluate


def reference_chunks(text: str | None, chunking: ChunkingConfig) -> list[int]:
    data = (text or "").encode()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        size = end - start
        limit = chunking.strict_limit if size < chunking.usual else chunking.loose_limit
        if (
            (size >= chunking.least and rolling_hash < limit)
            or size == chunking.most
            or end == len(data)
        ):
            chunks.add(
                ((xxhash.xxh3_64_intdigest(data[start:end]) << 16 | size) + 2**63)
                % 2**64
                - 2**63
            )
            start, rolling_hash = end, 0
    return sorted(chunks)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(128, 512, 2048, normalisation=2)]
)
def test_fingerprints_match_rolling_hash_reference(spark, chunking):
    texts = [
        None,
        "",
        "é",
        "a" * 3000,
        generate_random_text(0, 100_000),
        *(generate_random_text(seed % 50, seed % 50 * 9) for seed in range(100)),
    ]
    actual = evaluate(spark, lambda text: fingerprint(text, chunking), "string", texts)
    assert actual == [reference_chunks(text, chunking) for text in texts]


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_random_text(1, 2000)
    other_text = generate_random_text(2, 2000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, other_text + text),
        (text + other_text, text),
        (text, other_text),
    ]
    pairs += [(None, ""), ("", text), (text, None)]
    pairs_df = create_corpus_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, one string, two string",
    )
    containment_score = containment(fingerprint(col("one")), fingerprint(col("two")))
    actual = [
        row[1] for row in sorted(pairs_df.select("at", containment_score).collect())
    ]
    assert actual == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.03)
    assert pairs_df.limit(0).select(containment_score).collect() == []


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="chunk sizes"):
        ChunkingConfig(least=4)
