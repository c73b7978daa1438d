"""Tests for the toxicity, quality and language classifiers. All texts and insults are synthetic."""

from __future__ import annotations

import random
import statistics
import zlib
from itertools import combinations

import numpy as np
import pytest

from shopsift.llm import language, quality, queries, toxicity
from shopsift.llm.training import (
    SampleLimits,
    sample_labelled_documents,
    load_model,
    save_model,
)
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_text_batch,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
)

INSULTS = ["zworp", "ürxx"]
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop", "dd": "абвгдежз"}
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "?! 12"),
    *((key, generate_prose(-1)) for key in (None, 4, 4)),
    (5, generate_prose(-2, 200_000)),
]


def make_labels_df(spark, rows, label_col):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"doc_id bigint, {label_col} int")
    )


def generate_toxic_text(seed):
    words = generate_prose(seed).split()
    words.insert(random.Random(seed).randrange(len(words)), INSULTS[seed % 2])
    return " ".join(words)


def generate_corrupted_text(seed, num_words=900):
    """Generate otherwise clean text containing one low-quality passage."""
    return f"{generate_prose(seed, num_words)} {generate_prose(-seed, 150).upper().replace(' ', '!!! ')} {generate_prose(seed + 1, num_words // 3)}"


def collect_by_doc_id(df):
    rows = collect_dicts(df)
    assert sorted(repr(row["doc_id"]) for row in rows) == sorted(
        repr(row[0]) for row in EDGE_CASE_ROWS
    )
    return {row.pop("doc_id"): row for row in rows}


@pytest.fixture(scope="module")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id < 180
                else generate_prose(doc_id, 300)
            ),
        )
        for doc_id in range(100, 700)
    ]
    labels = [(doc_id, int(doc_id < 180)) for doc_id, _ in rows] + [
        (1, 1),
        (2, None),
        (None, 1),
        (100, 0),
        (9999, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return toxicity.fit_toxicity_model(docs_df, make_labels_df(spark, labels, "toxic"))


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (i, generate_prose(i, 5 * i) if i % 3 else generate_corrupted_text(i, 3 * i))
        for i in range(9, 300)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows] + [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 1),
        (4, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return quality.fit_quality_model(docs_df, make_labels_df(spark, labels, "quality"))


@pytest.fixture(scope="module")
def language_model(spark):
    langs = [*ALPHABETS] * 20 + ["aa"] * 300
    rows = [
        (doc_id, generate_prose(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(langs, 100)
    ]
    return language.fit_language_model(
        with_clashing_columns(
            documents(spark, [*rows, *EDGE_CASE_ROWS, (6, "42", "zz")])
        )
    )


def test_sampling_respects_both_limits_and_supports_class_balancing(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, str(doc_id).zfill(10 if doc_id else 10_000))
            for doc_id in range(1000)
        ]
        * 2,
    )
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id < 20) AS label")
    assert (
        sample_labelled_documents(docs_df, labels_df, SampleLimits(100, 10**6)).count()
        == 100
    )
    assert (
        sample_labelled_documents(docs_df, labels_df, SampleLimits(1000, 555)).count()
        == 55
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, SampleLimits(100, 5000), balanced=True
        )
        .filter("label = 1")
        .count()
        == 19
    )


def test_toxicity_locates_toxic_sentences_and_aggregates_sentence_scores(
    spark, toxicity_model
):
    text = f"É{generate_prose(1, 800)} Abc ZWORP def! {generate_prose(2, 8)}\nÜrxx ab\n{generate_prose(3, 800)}"
    ((_, score, toxic_spans),) = collect_tuples(
        toxicity.score_toxicity(documents(spark, [(1, text)]), toxicity_model)
    )
    assert [
        text.encode()[span["start"] : span["end"]].decode() for span in toxic_spans
    ] == ["Abc ZWORP def", "Ürxx ab"]
    (unfiltered,) = toxicity_model.judge(make_text_batch(text), threshold=0).to_pylist()
    assert len(unfiltered["sentences"]) == 203
    assert (
        score
        == pytest.approx(
            1 - np.prod([1 - sentence["score"] for sentence in unfiltered["sentences"]])
        )
        and score > 0.9
    )


def test_toxicity_handles_edge_cases(spark, toxicity_model, odd_docs):
    results = collect_by_doc_id(toxicity.score_toxicity(odd_docs, toxicity_model))
    assert (
        results[1] == results[2] == {"score": 0, "sentences": []}
        and results[None] == results[4]
    )
    toxic_suffix_df = with_clashing_columns(
        documents(spark, [(9, generate_prose(-2, 200_000) + " zworp")])
    )
    assert collect_tuples(
        toxicity.drop_toxic(odd_docs.union(toxic_suffix_df), toxicity_model)
    ) == collect_tuples(odd_docs)


def test_attention_locates_low_quality_passage(spark, quality_model):
    texts = [generate_prose(1000, 2000), generate_corrupted_text(1001, 1500)]
    scores_df = quality.score_quality(documents(spark, enumerate(texts)), quality_model)
    clean, corrupted = collect_tuples(scores_df, "doc_id", "score", "focus")
    assert (
        clean[1] > 0.9
        and corrupted[1] < 0.1
        and "!!!" in texts[1][corrupted[2]["start"] : corrupted[2]["end"]]
    )


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, quality.NUM_FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    model = quality.init_quality_model(features)
    for weights in model.weights.values():
        weights += rng.normal(0, 0.2, weights.shape)

    def compute_perturbed_loss(name, delta):
        model.weights[name] += delta
        scores = model.forward(features, sizes).scores
        model.weights[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, sizes, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quality_handles_edge_cases(quality_model, odd_docs):
    results = collect_by_doc_id(quality.score_quality(odd_docs, quality_model))
    assert (
        results[1] == results[2]
        and results[1]["n_passages"] == 1
        and results[None] == results[4]
    )
    assert results[5]["n_passages"] == -(
        -len(EDGE_CASE_ROWS[-1][1]) // quality.PASSAGE_BYTES
    )
    assert all(0 <= row["score"] <= 1 for row in results.values())


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_meet_min_hamming_distance_and_correct_bit_errors(count):
    codes = language.build_codewords(count)
    num_bits = codes.shape[1]
    min_distance = min((left != right).sum() for left, right in combinations(codes, 2))
    assert 2 * min_distance >= num_bits and (np.ptp(codes, axis=0) == 2).all()
    model = language.LanguageModel(
        [], codes, np.empty(0), np.full(codes.shape, 1 / num_bits)
    )
    corrupted_codes = (
        3 * codes * np.where(np.arange(num_bits) < (min_distance - 1) // 2, -1, 1)
    )
    assert model.decode(corrupted_codes).argmax(axis=1).tolist() == list(range(count))


def test_identifies_rare_languages_and_flags_mixed_texts_as_ambiguous(
    spark, language_model
):
    texts = [generate_prose(1, 12, letters).upper() for letters in ALPHABETS.values()]
    texts += [
        generate_prose(2, n, ALPHABETS["cc"])
        + " "
        + generate_prose(3, 100 - n, ALPHABETS["dd"])
        for n in range(101)
    ]
    results = collect_tuples(
        language.identify_languages(documents(spark, enumerate(texts)), language_model)
    )
    assert [(lang, ambiguous) for _, lang, _, _, ambiguous in results[:4]] == [
        (lang, False) for lang in ALPHABETS
    ]
    ambiguous_pairs = {
        tuple(sorted((lang, runner_up)))
        for _, lang, _, runner_up, ambiguous in results
        if ambiguous
    }
    assert ambiguous_pairs == {("cc", "dd")}


def test_language_identification_handles_edge_cases(language_model, odd_docs):
    results = collect_by_doc_id(language.identify_languages(odd_docs, language_model))
    assert (
        results[1]
        == results[2]
        == results[3]
        == {"lang_pred": "und", "score": 0, "runner_up": None, "ambiguous": True}
    )
    assert results[None] == results[4] and results[5][
        "lang_pred"
    ] in language_model.languages == list(ALPHABETS)


def test_scores_are_independent_of_batching(
    toxicity_model, quality_model, language_model
):
    texts = [
        "zwo",
        "rp",
        "",
        "a.",
        generate_toxic_text(1),
        None,
        generate_corrupted_text(2),
        "é",
    ]
    for predict in (
        lambda batch: toxicity_model.judge(batch, 0.5),
        quality_model.judge,
        language_model.judge,
    ):
        assert predict(make_text_batch(*texts)).to_pylist() == [
            predict(make_text_batch(text))[0].as_py() for text in texts
        ]


def test_save_and_load_preserve_predictions(
    spark, tmp_path, toxicity_model, quality_model, language_model
):
    batch = make_text_batch(generate_toxic_text(1), generate_corrupted_text(2))
    for model, *args in [(toxicity_model, 0.5), (quality_model,), (language_model,)]:
        path = str(tmp_path / type(model).__name__)
        save_model(spark, model, path)
        assert load_model(spark, type(model), path).judge(batch, *args) == model.judge(
            batch, *args
        )


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = documents(spark, [])
    single_df = documents(spark, [(1, "some text", "en")])
    untrained_toxicity = toxicity.fit_toxicity_model(
        empty_df, make_labels_df(spark, [], "toxic")
    )
    untrained_quality = quality.fit_quality_model(
        empty_df, make_labels_df(spark, [], "quality")
    )
    untrained_language = language.fit_language_model(empty_df)
    assert (
        collect_tuples(toxicity.score_toxicity(single_df, untrained_toxicity), "score")[
            0
        ][0]
        < 0.01
    )
    assert collect_tuples(
        quality.score_quality(single_df, untrained_quality), "score"
    ) == [(0.5,)]
    assert collect_tuples(
        language.identify_languages(single_df, untrained_language), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_tuples(
        language.identify_languages(single_df, language.fit_language_model(single_df)),
        "lang_pred",
        "score",
    ) == [("en", 1)]
    assert (
        toxicity.score_toxicity(empty_df, untrained_toxicity).isEmpty()
        and quality.score_quality(empty_df, untrained_quality).isEmpty()
    )
    assert language.identify_languages(empty_df, untrained_language).isEmpty()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_data(spark, large_tables, query, label):
    true_labels = dict(read_rows(large_tables, "labels", "doc_id", label))
    rows = collect_dicts(query(spark, large_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    for class_label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == class_label
        ]
        assert (
            statistics.mean(row["predicted"] == class_label for row in held_out_rows)
            >= 0.9
        )


def test_language_accuracy_on_held_out_data(spark, large_tables):
    true_langs = dict(read_rows(large_tables, "documents", "doc_id", "lang"))
    predictions_df = queries.document_languages(spark, large_tables)
    held_out_rows = collect_tuples(
        predictions_df.filter("held_out"), "doc_id", "lang_pred"
    )
    assert [doc_id for doc_id, _ in held_out_rows] == sorted(
        key for key in true_langs if zlib.crc32(str(key).encode()) % 4 == 2
    )
    assert (
        statistics.mean(true_langs[doc_id] == lang for doc_id, lang in held_out_rows)
        >= 0.99
    )
