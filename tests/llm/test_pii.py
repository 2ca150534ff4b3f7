"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fareloom.llm import queries
from fareloom.llm.expressions import prefix_scan
from fareloom.llm.pii_examples import generate_annotated_examples
from fareloom.llm.pii_training import default_detector
from tests.llm.support import create_corpus_df
from tests.support import evaluate, get_physical_plan


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_prefix_scan_computes_running_totals_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 700)]
    totals = evaluate(
        spark,
        lambda array_col: prefix_scan(array_col, lambda acc, x: acc + x),
        "array<int>",
        arrays,
    )
    assert totals == [list(accumulate(values, initial=0)) for values in arrays]


def test_base_spans_equal_leftmost_regex_matches(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(555)",
        "0255",
        "256",
        "1.2",
        "4111111111111111",
        "😀",
        "\n",
        "٣",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)),
    ]
    for text, spans in zip(
        texts, evaluate(spark, detector.spans, "string", texts), strict=True
    ):
        assert sorted(span[:3] for span in spans if span.is_base) == sorted(
            find_baseline_spans(text)
        ), text


def test_redacts_additional_spans_based_on_format_and_context(spark, detector):
    expected = {
        "😀 write to ann.lee@mail.example.org.﻿": "😀 write to [EMAIL].﻿",
        "1.2.3.4﻿x": "[IP]﻿x",
        "or annlee [at] example [dot] org today": "or [EMAIL] today",
        "call 2025550147 tonight": "call [PHONE] tonight",
        "her SSN is 078-05-1120.": "her SSN is [NATIONAL_ID].",
        "from 2001:db8:85a3:0:0:8a2e:370:7334 again": "from [IP] again",
        "password=f00dfeed4badc0de17 works": "password=[SECRET] works",
        "+1 (202) 555-0147 4111111111111111 and": "[PHONE] [CARD] and",
    }
    non_pii_texts = [
        None,
        "",
        "order 2025550147 shipped",
        "on 2024-03-15 at 10:30:45",
        "Apache License, Version 2.0.",
    ]
    non_pii_texts += [
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "die Donaudampfschifffahrtsgesellschaft",
    ]
    non_pii_texts += ["number 0826257060216530 here", "see https://example.org/about"]
    expected |= {text: text for text in non_pii_texts}
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, detector.redacted, "string", list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_redaction_handles_very_long_texts_and_matches(spark, detector):
    texts = [
        "a" * 2_000_000 + " @",
        "1 " * 300_000,
        "é x@y.org " * 20_000,
        "x@" + "y." * 100_000 + "z",
    ]
    assert evaluate(spark, detector.redacted, "string", texts) == [
        *texts[:2],
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]


def test_span_precision_and_recall_on_held_out_examples(spark, detector):
    rows = (
        generate_annotated_examples(spark, 1500, seed=7)
        .withColumn("found", detector.spans(col("text")))
        .collect()
    )
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted_spans = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.found
    }
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_detector_handles_duplicate_rows_null_ids_and_empty_input(spark, detector):
    docs_df = create_corpus_df(spark, [(1, "a@b.co"), (1, "a@b.co"), (None, "a@b.co")])
    assert [
        row[0] for row in docs_df.select(detector.redacted(col("text"))).collect()
    ] == ["[EMAIL]"] * 3
    assert docs_df.limit(0).select(detector.spans(col("text"))).collect() == []


def test_personal_data_query_reports_base_spans(spark, small_dir):
    result_df = queries.personal_data(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_baseline_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in BASELINE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
