"""The toxic text and the email address in these tests are synthetic."""

from collections import Counter

import corpus_pipeline
from fareloom.llm.__main__ import main
from fareloom.llm.runtime import store
from fareloom.llm.tables import SCHEMAS, read_corpus_table
from fareloom.session import create_local_df
from tests.llm.support import create_corpus_df, generate_random_text


def collect_stage_results(spark, docs_df, data_dir) -> dict[str, list]:
    create_local_df(spark, [], SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    results, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, str(data_dir)), name)
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        generate_random_text(1, 200),
        generate_random_text(1, 199),
        f"{generate_random_text(2, 50)} you stupid idiot",
        "ask ann@example.org",
    ]
    texts += [None, "", generate_random_text(3, 30_000)]
    rows = [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, generate_random_text(4, 20), "en", None, 1)]
    results = collect_stage_results(
        spark, create_corpus_df(spark, rows, SCHEMAS["documents"]), tmp_path
    )

    results["packing"] = [row for row in results["packing"] if row.piece == 0]
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["toxicity"] == Counter([0, 0, 1, 3, 4, 5, 6, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([0, 3, 4, 5, 6, None])
    )
    redacted = {row.doc_id: (row.text, row.n_chars) for row in results["personal_data"]}
    assert (redacted[3], redacted[4], redacted[6]) == (
        ("ask [EMAIL]", 11),
        (None, None),
        (texts[6], len(texts[6])),
    )
    assert (
        id_counts["mixing"].keys() == id_counts["personal_data"].keys()
        and id_counts["mixing"][None] == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_returns_no_rows_at_any_stage(spark, tmp_path):
    assert not any(
        collect_stage_results(
            spark, create_corpus_df(spark, [], SCHEMAS["documents"]), tmp_path
        ).values()
    )


def test_full_pipeline_drops_toxic_documents_and_keeps_most_others(spark, small_dir):
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()
    }
    labels = read_corpus_table(spark, small_dir, "labels").collect()
    outcome_counts = Counter((row.toxic, row.doc_id in retained_ids) for row in labels)
    assert outcome_counts[1, False] >= 9 * outcome_counts[1, True]
    assert outcome_counts[0, True] >= 5 * outcome_counts[0, False]


def test_cli_writes_single_operator_output(spark, tiny_dir, tmp_path):
    main(["source_mix", "--data", tiny_dir, "--out", str(tmp_path / "mix")])
    assert (
        spark.read.parquet(str(tmp_path / "mix")).count()
        == read_corpus_table(spark, tiny_dir, "documents").count()
    )
