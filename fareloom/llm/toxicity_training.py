"""Toxicity model training on labelled documents: term selection, spelling weights and logistic calibration."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    log1p,
    max_by,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.arrays import flatten_bytes, run_start_mask, split_text_batches
from fareloom.llm.lexicon import LexiconAutomaton, Term
from fareloom.llm.runtime import (
    Batches,
    broadcast_if_small,
    hash_bucket,
    kept_by_worker,
    lookup,
    map_batches,
    map_column,
    store,
)
from fareloom.llm.toxicity import WEIGHT_BY_EDITS, ToxicityModel, extract_words
from fareloom.sources.storage import temporary_tables

STEM_LENGTHS = range(4, 8)
MIN_STEM_SPELLINGS = 3
MIN_PRECISION = 0.8
# Minimum log-likelihood ratio for a term. At a 10% base rate, three toxic documents and no clean ones are enough.
MIN_STRENGTH = 6.0

_SLICE_BYTES = 3 * 2**20
_LOTS_PER_DRAW = 1024
_NON_TOXIC_WEIGHT = 4
_CURVE_PRIOR_PRECISION = 0.25


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 250_000,
    max_entries: int = 200_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1), starting from ``base_model``.

    At most ``max_examples`` labelled documents are sampled uniformly by id hash, so training cost and model size
    do not grow with the corpus. Rows with a null id or label are ignored, and duplicate labels for a document
    resolve to the maximum. Without labels, the result scores the same as ``base_model``. The model must fit in
    memory: more than ``max_entries`` terms or spellings raises an error rather than truncating the model.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with temporary_tables(docs.sparkSession):
        sampled_labels = _sample_rows(store(valid_labels, "known-labels"), max_examples)
        train_df = store(
            docs.select("doc_id", "text").join(
                lookup(sampled_labels, "labels"), "doc_id"
            ),
            "labelled-texts",
        )
        return _fitted(train_df, base_model, max_entries)


def _sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows, or all rows if there are fewer, without sorting them in a single task.

    Rows are hashed into small buckets. Whole buckets are taken in order, and only the one that would exceed the
    limit is truncated.
    """
    bucket = hash_bucket(
        max(1, math.ceil(df.count() * _LOTS_PER_DRAW / max(max_rows, 1))), "doc_id"
    )
    candidates = df.filter(bucket < 2 * _LOTS_PER_DRAW)
    remaining = max_rows
    for bucket_id, size in sorted(candidates.groupBy(bucket).count().collect()):
        if size > remaining:
            partial_bucket = (
                candidates.filter(bucket == bucket_id)
                .orderBy(xxhash64("doc_id"), "doc_id")
                .limit(remaining)
            )
            return candidates.filter(bucket < bucket_id).union(partial_bucket)
        remaining -= size
    return candidates


def _fitted(
    train_df: DataFrame, base_model: ToxicityModel, max_entries: int
) -> ToxicityModel:
    vocabulary = store(
        _word_counts(train_df, col("toxic"))
        .groupBy("word")
        .agg(
            F.sum(col("texts") * col("group")).alias("toxic"),
            F.sum("texts").alias("texts"),
        ),
        "labelled-words",
    )
    base_rate = train_df.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()[0]

    learned_terms = _collect_entries(
        _select_terms(train_df, vocabulary, base_model.terms, base_rate), max_entries
    )
    terms = tuple(sorted({*base_model.terms, *(Term(*row) for row in learned_terms)}))
    spellings = _collect_entries(
        vocabulary.filter(map_column(col("word"), _is_match, "boolean", terms=terms)),
        max_entries,
    )
    return _calibrate(
        _fit_weights(replace(base_model, terms=terms), spellings, base_rate), train_df
    )


def _collect_entries(rows: DataFrame, max_entries: int) -> list[Row]:
    entries = rows.limit(max_entries + 1).collect()
    if len(entries) > max_entries:
        raise ValueError(
            f"the model needs more than {max_entries} entries; raise max_entries"
        )
    return sorted(entries)


def _word_counts(docs: DataFrame, group: Column) -> DataFrame:
    """Return each word's document frequency per group, as partial counts."""
    grouped = docs.select(group.cast("long").alias("group"), "text")
    return map_batches(grouped, _count_words, "group long, word string, texts long")


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        words, vocabulary = extract_words(*flatten_bytes(batch["text"]))
        spellings = vocabulary.dictionary_encode()
        groups, group_indices = np.unique(
            batch["group"].to_numpy(), return_inverse=True
        )
        doc_word_keys = np.sort(
            words.text_numbers() << 32 | spellings.indices.to_numpy()[words.codes]
        )
        doc_word_keys = doc_word_keys[run_start_mask(doc_word_keys)]
        keys, counts = np.unique(
            group_indices[doc_word_keys >> 32] << 32 | doc_word_keys.astype(np.uint32),
            return_counts=True,
        )
        word_strings = spellings.dictionary.take(keys.astype(np.uint32))
        yield pa.record_batch(
            {"group": groups[keys >> 32], "word": word_strings, "texts": counts}
        )


def _select_terms(
    train_df: DataFrame,
    vocabulary: DataFrame,
    base_terms: tuple[Term, ...],
    base_rate: float,
) -> DataFrame:
    """Select the words and stems that are the strongest predictor in at least one toxic document.

    Benign words in a heavily duplicated toxic text also correlate with the label, but the abusive terms in the
    same text outrank them.
    """
    word = col("word")
    forms = array(
        struct(word.alias("text"), lit(False).alias("is_stem")),
        *(
            when(
                length(word) >= size,
                struct(word.substr(1, size).alias("text"), lit(True).alias("is_stem")),
            )
            for size in STEM_LENGTHS
        ),
    )
    word_forms = vocabulary.select("*", inline(array_compact(forms)))
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    precision = toxic_count / col("texts")
    likelihood_ratio = toxic_count * log(precision / base_rate) + coalesce(
        clean_count * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    is_base_term = ~col("is_stem") & col("text").isin(
        [term.text for term in base_terms]
    )
    candidates = store(
        word_forms.groupBy("text", "is_stem")
        .agg(
            count_if(toxic_count > 0).alias("spellings"),
            F.sum("toxic").alias("toxic"),
            F.sum("texts").alias("texts"),
        )
        .filter((precision >= max(MIN_PRECISION, base_rate)) & (col("text") != ""))
        .filter(~col("is_stem") | (col("spellings") >= MIN_STEM_SPELLINGS))
        .select(
            "text",
            "is_stem",
            when(is_base_term, float("inf"))
            .otherwise(likelihood_ratio)
            .alias("strength"),
        )
        .filter(col("strength") >= MIN_STRENGTH),
        "candidate-terms",
    )
    candidate_words = word_forms.join(
        broadcast_if_small(candidates), ["text", "is_stem"]
    ).select("word", *candidates.columns)
    ranking_key = struct("strength", ~col("is_stem"), length("text"), "text")
    return (
        _word_counts(train_df.filter("toxic = 1"), col("doc_id"))
        .join(lookup(candidate_words, "candidate-words"), "word")
        .groupBy("group")
        .agg(max_by(struct("text", "is_stem"), ranking_key).alias("term"))
        .select("term.*")
        .distinct()
    )


def _is_match(words: pa.Array, terms: tuple[Term, ...]) -> pa.Array:
    automaton = kept_by_worker(LexiconAutomaton, terms)
    return pa.array(
        [automaton.match(word) is not None for word in words.to_pylist()], pa.bool_()
    )


def _fit_weights(
    model: ToxicityModel, spellings: list[Row], base_rate: float
) -> ToxicityModel:
    """Weight observed spellings by toxic rate, and pool them by match to get fallback weights for unseen spellings."""
    automaton = LexiconAutomaton(model.terms)
    by_match = defaultdict(list)
    for spelling in spellings:
        by_match[automaton.match(spelling.word)].append(spelling)

    def compute_excess_rate(spelling: Row) -> float:
        return max(0.0, (spelling.toxic / spelling.texts - base_rate) / (1 - base_rate))

    word_weights = dict(model.word_weights)
    match_weights = dict(model.match_weights)
    for match, variants in by_match.items():
        total_excess = sum(map(compute_excess_rate, variants))
        match_weight = (WEIGHT_BY_EDITS[match.edits] + total_excess) / (
            1 + total_excess + _NON_TOXIC_WEIGHT * (len(variants) - total_excess)
        )
        match_weights[match] = round(match_weight, 2)
        word_weights |= {
            row.word: round(
                (match_weight + compute_excess_rate(row) * row.texts) / (1 + row.texts),
                2,
            )
            for row in variants
        }
    return replace(
        model,
        word_weights=tuple(word_weights.items()),
        match_weights=tuple(match_weights.items()),
    )


def _calibrate(model: ToxicityModel, train_df: DataFrame) -> ToxicityModel:
    """Fit the logistic bias and slope by Newton's method, regularized towards the model's current values.

    Only a histogram is collected to the driver.
    """
    evidence_bin = F.round(log1p(model.evidence(col("text"))), 2).alias("level")
    histogram = (
        train_df.select(evidence_bin, "toxic")
        .groupBy("level")
        .agg(F.sum("toxic"), count("*"))
        .collect()
    )
    bins, toxic_counts, doc_counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.stack((np.ones_like(bins), bins), axis=1)
    prior = np.array([model.bias, model.slope])
    coefficients = prior.copy()
    for _ in range(200):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (
            doc_counts * probs - toxic_counts
        ) + _CURVE_PRIOR_PRECISION * (coefficients - prior)
        hessian = design.T * (
            doc_counts * probs * (1 - probs)
        ) @ design + _CURVE_PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return replace(model, bias=float(coefficients[0]), slope=float(coefficients[1]))
