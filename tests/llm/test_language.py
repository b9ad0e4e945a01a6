from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthloom.llm import plans
from growthloom.llm.byte_network import ByteNetwork
from growthloom.llm.language import fit_languages, filter_by_language_score
from growthloom.sources.tables import create_local_df
from tests.llm.support import create_documents_df, evaluate_per_text, generate_text

# Two synthetic languages with the same alphabet, so only character order distinguishes them.
SYLLABLES = {"xa": ["ka", "lo", "mi "], "xb": ["ko", "li", "ma "]}
LABELLED_SCHEMA = "text string, lang string"


def generate_sentence(lang: str, seed: int, n_syllables: int = 60) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=n_syllables))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    edge_cases = [(None, "xa"), ("", "xc"), ("unlabelled", None), rows[0]]
    return create_local_df(spark, rows + edge_cases, LABELLED_SCHEMA).withColumns(
        {"window": F.lit(1), "data": F.lit(2)}
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples, steps=150)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(parameter.astype(float) for parameter in ByteNetwork.at_random(3, rng))
    )
    windows = rng.integers(0, 256, (5, 12), dtype=np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss(candidate: ByteNetwork) -> float:
        return -np.log(candidate.probabilities(windows)[np.arange(5), labels]).mean()

    for name, parameter, gradient in zip(
        network._fields, network, network.gradient(windows, labels)
    ):
        step = (
            1e-6
            * rng.normal(size=parameter.shape)
            * ((parameter != 0) | (name != "filters"))
        )
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: parameter + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_identify_uses_all_windows_and_returns_und_for_text_without_letters(
    spark, model
):
    mixed_text = generate_sentence("xa", 0, 100_000) + generate_sentence(
        "xb", 0, 300_000
    )
    texts = [
        generate_sentence("xa", 99),
        generate_sentence("xb", 99, 8),
        mixed_text,
        None,
        "",
        "12 + 3 = 15!",
    ]
    predictions = evaluate_per_text(spark, texts, model.identify("text"))
    assert [row.lang for row in predictions] == ["xa", "xb", "xb", "und", "und", "und"]
    assert (
        predictions[2].score == pytest.approx(0.75, abs=0.02)
        and predictions[3].score == 0
    )


def test_training_is_independent_of_partitioning(examples, model):
    retrained = fit_languages(examples.repartition(5), steps=150)
    assert retrained.languages == model.languages == ("xa", "xb")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_filter_populates_lang_and_preserves_other_columns(spark, model):
    rows = [(generate_sentence("xb", 1), None, 1, 2)] * 2 + [
        ("...", "xa", 1, 2),
        (None, None, None, None),
    ]
    docs_df = create_local_df(spark, rows, f"{LABELLED_SCHEMA}, found int, row int")
    assert (
        filter_by_language_score(docs_df, model).collect()
        == [(generate_sentence("xb", 1), "xb", 1, 2)] * 2
    )
    assert filter_by_language_score(docs_df.limit(0), model).count() == 0
    assert (
        filter_by_language_score(
            create_documents_df(spark, [generate_sentence("xa", 1)]), model
        )
        .first()
        .lang
        == "xa"
    )


def test_model_trained_on_empty_input_predicts_und(spark):
    model = fit_languages(create_local_df(spark, [], LABELLED_SCHEMA))
    assert evaluate_per_text(spark, ["text"], model.identify("text")) == [("und", 0.0)]


def test_held_out_accuracy(spark, larger_dir):
    docs_df = plans.read_corpus_table(spark, larger_dir)
    predictions_df = plans.language_predictions(spark, larger_dir).join(
        docs_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )


def test_filter_rejects_unseen_scripts_but_allows_single_foreign_word(spark):
    train_df = create_documents_df(
        spark, [generate_text(seed, 50) for seed in range(5)]
    ).withColumn("lang", F.lit("xx"))
    model = fit_languages(train_df, steps=1)
    texts = [
        generate_text("new", 20),
        f"{generate_text('quoting', 20)} 東京",
        "Это совсем другой язык.",
        "日本語のテキストです",
    ]
    filtered_df = filter_by_language_score(create_documents_df(spark, texts), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]
