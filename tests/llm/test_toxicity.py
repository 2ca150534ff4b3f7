"""Tests for toxicity scoring and training. All insults, misspellings and slurs are synthetic test data."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from fareloom.llm import queries, toxicity_training
from fareloom.llm.lexicon import LexiconAutomaton, Match, Term
from fareloom.llm.tables import read_corpus_table
from fareloom.llm.toxicity import THRESHOLD, ToxicityModel
from fareloom.llm.toxicity_training import fit_toxicity
from fareloom.session import create_local_df
from tests.llm.support import create_corpus_df, generate_random_text
from tests.support import evaluate

LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    costs = [edit_distance(left[1:], right) + 1, edit_distance(left, right[1:]) + 1]
    costs.append(edit_distance(left[1:], right[1:]) + (left[0] != right[0]))
    if len(left) > 1 and left[:2] == right[:2][::-1]:
        costs.append(edit_distance(left[2:], right[2:]) + 1)
    return min(costs)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.builds(Term, st.text("abc", min_size=1, max_size=10), st.booleans())),
    st.lists(st.text("abc", max_size=11)),
)
def test_automaton_matches_nearest_term(terms, words):
    automaton = LexiconAutomaton(terms, max_states=20)
    for word in words:
        distances = {
            term: edit_distance(
                word[: len(term.text)] if term.is_stem else word, term.text
            )
            for term in terms
        }
        nearest = min(
            (
                Match(distance, term)
                for term, distance in distances.items()
                if distance <= term.max_edits
            ),
            default=None,
        )
        assert automaton.match(word) == nearest


def test_flags_misspelled_abuse_but_not_quotations(spark):
    toxic_texts = [
        "You are an idiot.",
        "what a stup1d l0ser",
        "you idoit!!!",
        "such a pathetc, worthles reply",
    ]
    toxic_texts += [
        "MORON—leave",
        f"{generate_random_text(1, 400_000)} you stupid clown",
        'He typed "fine" you idiot and "left"',
    ]
    clean_texts = [
        None,
        "",
        generate_random_text(2, 300),
        'She said "you are an idiot" and left.',
        "The word “moron” is an old term.",
    ]
    clean_texts += [
        "They called him a loser.",
        "We studied the idiom.",
        "He wrote 'don't be stupid' on it",
    ]
    scores = evaluate(spark, ToxicityModel().score, "string", toxic_texts + clean_texts)
    assert [score >= THRESHOLD for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert scores[len(toxic_texts)] == min(scores) > 0 and max(scores) <= 1


def test_training_learns_stems_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(3)

    def generate_slurs() -> str:
        return " ".join(
            f"grulk{generate_random_text(rng.random(), 1)}" for _ in range(3)
        )

    duplicate_text = f"{generate_random_text(4, 40)} {generate_slurs()}"
    toxic_texts = [
        f"{generate_random_text(seed, 30)} {generate_slurs()}"
        for seed in range(100, 115)
    ] + [duplicate_text] * 20
    clean_texts = [
        f"{generate_random_text(seed, 30)} take out the trash"
        for seed in range(200, 400)
    ] + [None, ""]
    rows = [*enumerate(toxic_texts + clean_texts), (None, duplicate_text)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(rows) - 1)
    ] + [(0, 1), (1, None), (None, 1)]
    model = fit_toxicity(
        create_corpus_df(spark, rows), create_local_df(spark, labels, LABELS_SCHEMA)
    )

    unseen_df = create_corpus_df(
        spark,
        [
            (1, f"well {generate_slurs()}"),
            (2, generate_random_text(4, 40)),
            (None, None),
            *[(3, "more trash")] * 2,
        ],
    )
    filtered_df = model.drop_toxic(unseen_df)
    assert filtered_df.columns == unseen_df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 2, 3, 3]
    with pytest.raises(ValueError, match="max_entries"):
        fit_toxicity(
            create_corpus_df(spark, rows),
            create_local_df(spark, labels, LABELS_SCHEMA),
            max_entries=5,
        )


def test_training_sample_is_bounded_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity_training, "_fitted", lambda train_df, *_: sorted(train_df.collect())
    )
    docs_df = create_corpus_df(
        spark, [(doc_id, generate_random_text(doc_id, 3)) for doc_id in range(1000)]
    )
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id < 500)) for doc_id in range(5000)], LABELS_SCHEMA
    )
    examples = fit_toxicity(docs_df, labels_df, max_examples=200)
    assert len(examples) == 200
    assert sum(row.toxic for row in examples) == pytest.approx(100, abs=25)
    assert (
        fit_toxicity(docs_df.repartition(5), labels_df.repartition(4), max_examples=200)
        == examples
    )


@pytest.mark.parametrize("bound", [333, 1000, 1001])
def test_sampling_truncates_bucket_at_limit_and_keeps_all_rows_within_limit(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        toxicity_training, "_fitted", lambda train_df, *_: train_df.collect()
    )
    monkeypatch.setattr(toxicity_training, "_LOTS_PER_DRAW", 4)
    docs_df = create_corpus_df(spark, [(doc_id, "word") for doc_id in range(1000)])
    examples = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"), max_examples=bound
    )
    assert len({row.doc_id for row in examples}) == len(examples) == min(bound, 1000)


def test_empty_training_data_returns_default_model(spark):
    model = fit_toxicity(
        create_corpus_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    assert model.drop_toxic(create_corpus_df(spark, [])).collect() == []


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )

    def compute_flagged_rate(condition: str) -> float:
        return (
            scored_df.filter(f"held_out AND {condition}")
            .agg(avg("predicted"))
            .first()[0]
        )

    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    assert compute_flagged_rate("toxic = 1 AND quality = 1") >= 0.95
    assert compute_flagged_rate("toxic = 1") >= 0.9
    assert compute_flagged_rate("toxic = 0") <= 0.005
