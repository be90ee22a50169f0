"""Held-out accuracy tests for the language, quality and toxicity classifiers on synthetic text."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colsight.llm import language, quality
from colsight.llm.characters import Characters, SpanHasher, iter_sections
from colsight.llm.factorization import FactorizationMachine, SparseRows
from colsight.llm.sampling import sample_labelled_texts, stratified_sample
from colsight.llm.text_form import extract_surface_features
from colsight.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows

SYLLABLES = {"aa": "ka lo mi nu re", "bb": "sch ung ö ber ka", "cc": "жи да но ве ру"}
LONG_TEXT = generate_prose(random.Random(0), 120_000, SYLLABLES["aa"])


def as_utf8(texts: list[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def evaluate_column(spark, texts: list[str | None], column) -> list:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", column)
    return [value for _, value in sorted(collect_rows(scored_df))]


def generate_junk_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(20, 80)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        (None, None, "aa"),
        (7, "", "bb"),
        (8, "unlabelled", None),
        rows[0],
        rows[0],
    ]
    return language.fit_language_model(documents(spark, rows, ", lang string"), 20)


def test_predicts_language_of_held_out_texts(spark, language_model):
    rng = random.Random(2)
    langs = [*SYLLABLES] * 20
    texts = [generate_prose(rng, 6, SYLLABLES[lang]).upper() for lang in langs]
    predictions = evaluate_column(spark, texts, language_model.predict())
    assert [pred["lang"] for pred in predictions] == langs
    assert all(0.9 < pred["score"] <= 1 for pred in predictions)


def test_language_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    mixed_text = (
        LONG_TEXT + " " + generate_prose(random.Random(3), 300_000, SYLLABLES["cc"])
    )
    texts = [None, "", "12 ... ½ 🚧", mixed_text, "中文"]
    predictions = [
        tuple(pred.values())
        for pred in evaluate_column(spark, texts, language_model.predict())
    ]
    assert predictions[:4] == [("und", 0.0)] * 3 + [("cc", 1.0)]
    assert predictions[4][0] == "aa" and predictions[4][1] < 0.5

    docs = documents(spark, enumerate(texts))
    filtered_docs = language.filter_by_language(docs, language_model)
    assert filtered_docs.columns == docs.columns and collect_rows(
        filtered_docs.select("doc_id")
    ) == [(3,)]


def test_language_model_learns_hundreds_of_languages_within_size_limit(spark):
    rows = [(n, chr(0x4E00 + n) * 30, f"tag{n}") for n in range(600)]
    docs = documents(spark, rows, ", lang string")
    model = language.fit_language_model(docs)
    assert_rows(
        docs.select("doc_id", model.predict()["lang"]),
        [(n, lang) for n, _, lang in rows],
    )
    assert len(pickle.dumps(model)) < 2**20

    empty_model = language.fit_language_model(docs.limit(0))
    assert empty_model.predict_batch(as_utf8(["x"])).to_pylist() == [
        {"lang": "und", "score": 0.0}
    ]


def test_ngrams_are_extracted_per_padded_word():
    texts = ["Ab, c", "", "déf ab"]
    padded = [
        [f" {word} " for word in text.lower().replace(",", "").split()]
        for text in texts
    ]
    expected = [
        [
            word[i : i + n]
            for word in words
            for n in (1, 2, 3)
            for i in range(len(word) - n + 1)
        ]
        for words in padded
    ]
    actual = [[] for _ in texts]
    for buckets, offsets in language.hashed_ngrams(
        Characters.decode(as_utf8(texts).tolist()), 30
    ):
        for row, start, end in zip(actual, offsets, offsets[1:]):
            row.extend(buckets[start:end])
    for buckets, ngrams in zip(actual, expected):
        ngrams = [ngram for ngram in ngrams if ngram != " "]
        assert (len(buckets), len(set(buckets))) == (len(ngrams), len(set(ngrams)))


def test_tied_scores_resolve_to_first_language():
    model = language.LanguageModel(
        ["aa", "bb"], np.zeros(2), np.zeros((2, 16), np.float32)
    )
    assert model.predict_batch(as_utf8(["x"])).to_pylist() == [
        {"lang": "aa", "score": 0.5}
    ]


def test_quality_filter_drops_held_out_junk_and_adapts_cutoff_to_corpus(spark):
    rng = random.Random(4)
    texts = [
        generate_prose(rng, rng.randint(5, 200)) if n % 4 else generate_junk_text(rng)
        for n in range(120)
    ]
    grades = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 1),
        (None, 0),
        (90, None),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        frame(spark, grades, "doc_id bigint, quality int")
    )
    docs = documents(spark, enumerate(texts))
    ranker = quality.fit_from_grades(docs, labels_df)

    held_out_docs = docs.filter("doc_id >= 80")
    filtered_docs = quality.filter_by_quality(held_out_docs, ranker)
    assert filtered_docs.columns == docs.columns
    assert sorted(collect_rows(filtered_docs.select("doc_id"))) == [
        (n,) for n in range(80, 120) if n % 4
    ]
    assert quality.filter_by_quality(filtered_docs, ranker).count() == 30
    assert (
        quality.filter_by_quality(held_out_docs, ranker, drop_share=0.5).count() == 20
    )

    score = quality.quality_score(ranker.strength(), 0.0)
    scores = evaluate_column(spark, [*EDGE_CASE_TEXTS, LONG_TEXT], score)
    assert all(0 <= value <= 1 for value in scores) and scores[0] == scores[1]


def test_pairwise_ranker_scores_preferred_texts_higher(spark):
    rng = random.Random(5)
    rows = [(generate_junk_text(rng), generate_prose(rng, 60)) for _ in range(40)] + [
        (None, None)
    ]
    pairs_df = frame(spark, rows, "preferred string, rejected string")
    strength = quality.fit_from_pairs(pairs_df, max_pairs=30).strength()
    preferred_score, rejected_score = evaluate_column(
        spark, [generate_junk_text(rng), generate_prose(rng, 60)], strength
    )
    assert preferred_score > 0 > rejected_score
    assert not quality.fit_from_pairs(pairs_df.limit(0)).weights.any()


@pytest.mark.parametrize(
    ("share", "below"), [(0, 0), (0.2, 2), (0.69, 2), (0.7, 7), (1, 10)]
)
def test_quantile_cutoff_does_not_split_ties(share, below):
    strengths = np.array([-2.0, 1.0, 3.0])
    counts = np.array([2, 5, 3])
    cutoff = quality.StrengthDistribution(strengths, counts).quantile(share)
    assert counts[strengths < cutoff].sum() == below


def test_quality_score_reaches_threshold_at_cutoff(spark):
    scores = [
        quality.quality_score(F.lit(strength), 1.5, 0.3) for strength in (1.499, 1.5)
    ]
    below_cutoff, at_cutoff = spark.range(1).select(*scores).first()
    assert below_cutoff < 0.3 <= at_cutoff


def test_surface_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a\nb\na a", "a a\nb"]
    unbatched_features = np.vstack(
        [extract_surface_features(as_utf8([text])) for text in texts]
    )
    assert (extract_surface_features(as_utf8(texts)) == unbatched_features).all()


def test_sections_cover_long_texts_without_splitting_words_or_characters():
    texts = [LONG_TEXT, "", "中" * 300_000, "short"]
    sections = [[] for _ in texts]
    for rows, (code_points, offsets) in iter_sections(as_utf8(texts)):
        assert np.diff(offsets).max() < 270_000
        for row, start, end in zip(rows, offsets, offsets[1:]):
            sections[row].append(
                code_points[start + 1 : end - 1].tobytes().decode("utf-32-le")
            )
    assert list(map("".join, sections)) == texts
    assert [
        word for section in sections[0] for word in section.split()
    ] == LONG_TEXT.split()


def test_span_hash_is_position_independent():
    hasher = SpanHasher(
        Characters.decode([b"abc xabc acb", b"z" * 10**6 + b"abc"]).codes
    )
    starts = np.array([1, 6, 10**6 + 15, 10])
    first_hash, second_hash, distant_hash, permuted_hash = hasher(starts, starts + 3)
    assert first_hash == second_hash == distant_hash != permuted_hash


def test_factorization_machine_learns_interaction_that_linear_model_cannot(spark):
    rng = random.Random(6)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(500)]
    texts = [
        f"{generate_prose(rng, 8)} {['squash', 'greet'][verb]} the {['zorbians', 'beetles'][target]}"
        for verb, target in cases
    ]
    is_toxic = [verb == target for verb, target in cases]
    label_rows = [
        *enumerate(map(int, is_toxic[:400])),
        (None, 1),
        (450, None),
        (0, int(is_toxic[0])),
    ]
    labels_df = with_conflicting_columns(
        frame(spark, label_rows, "doc_id bigint, toxic int")
    )
    docs = documents(spark, [*enumerate(texts), (1, None), (None, "")])

    def compute_accuracy(rank: int) -> float:
        score = fit_toxicity_model(docs, labels_df, rank=rank).score()
        scores = evaluate_column(
            spark, [*texts[400:], *EDGE_CASE_TEXTS, LONG_TEXT], score
        )
        assert all(0 <= value <= 1 for value in scores) and scores[100] == scores[101]
        return np.mean(
            [(value >= 0.7) == label for value, label in zip(scores, is_toxic[400:])]
        )

    assert compute_accuracy(rank=4) >= 0.95 and compute_accuracy(rank=0) <= 0.75


def test_learns_interaction_between_less_frequent_individually_uninformative_terms(
    spark,
):
    # These 300 words appear in every text and fill all the slots for frequent terms.
    filler = " ".join(chr(0x4E00 + n) for n in range(300))
    pairs = ["squash zorbians", "greet beetles", "squash beetles", "greet zorbians"]
    texts = [f"{filler} {pair}" for pair in pairs]
    docs = documents(spark, [(n, f"{texts[n % 4]} {n // 4}") for n in range(400)])
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 4 < 2) AS toxic")
    scores = evaluate_column(spark, texts, fit_toxicity_model(docs, labels_df).score())
    assert [score >= 0.7 for score in scores] == [True, True, False, False], scores

    empty_model = fit_toxicity_model(docs, labels_df.limit(0))
    assert empty_model.score_batch(as_utf8([*texts, None])).to_pylist() == [0.5] * 5


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.ones(1), rng.normal(size=5), rng.normal(size=(2, 5)) / 3
    )
    columns = np.array([0, 2, 3])
    values = np.array([1.0, 0.5, 2.0])
    interactions = model.factors[:, columns].T @ model.factors[:, columns]
    log_odds = (
        1 + model.weights[columns] @ values + values @ np.triu(interactions, 1) @ values
    )
    actual = model.probabilities(SparseRows(np.array([0, 3, 3]), columns, values))
    assert actual == pytest.approx(1 / (1 + np.exp([-log_odds, -1])))


def test_sample_size_is_bounded_per_class_with_duplicate_ids(spark):
    docs = spark.range(3000).selectExpr(
        "7L AS doc_id", "string(id) AS text", "int(id < 9) AS rare"
    )
    sample_df, class_counts = stratified_sample(docs, "rare", 100, F.col("text"))
    sample_counts = dict(collect_rows(sample_df.groupBy("rare").count()))
    assert (
        class_counts == {0: 2991, 1: 9}
        and sample_counts[1] == 9
        and 60 < sample_counts[0] < 140
    )
    assert (
        60
        < sample_labelled_texts(docs, docs.filter("rare = 1"), "rare", 100)[0].count()
        < 140
    )


def test_classifiers_distinguish_words_by_combining_marks(spark):
    # Two synthetic languages with the same consonants and different vowel signs.
    rng = random.Random(7)
    syllables = {"aa": "का ला मा तां", "ii": "कि लि मि तिं"}
    rows = [
        (n, generate_prose(rng, 30, syllables[lang]), lang)
        for n, lang in enumerate([*syllables] * 40)
    ]
    no_letters_row = (99, "\u0301\u093e 1\ufe0f\u20e3", None)
    docs = documents(spark, [*rows, no_letters_row], ", lang string")
    train_docs = docs.filter("doc_id < 60")
    predictions_df = docs.select(
        "doc_id", language.fit_language_model(train_docs).predict()["lang"]
    )
    assert_rows(predictions_df, [*((n, lang) for n, _, lang in rows), (99, "und")])

    model = fit_toxicity_model(
        docs, train_docs.selectExpr("doc_id", "int(lang = 'ii') AS toxic")
    )
    flagged_df = docs.filter(model.score() >= 0.7).select("doc_id")
    assert_rows(flagged_df, [(n,) for n, _, lang in rows if lang == "ii"])
