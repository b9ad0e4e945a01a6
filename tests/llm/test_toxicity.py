"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthloom.llm import plans
from growthloom.llm.toxicity import ToxicityModel, fit_toxicity
from growthloom.llm.transducers import Arc, Transducer
from growthloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_per_text,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, texts, model=ToxicityModel()):
    return evaluate_per_text(spark, texts, model.score("text"))


def test_transducer_composition_chains_outputs_and_selects_best_path():
    maybe_flip = Transducer(
        0, lambda state, symbol: [Arc(0, symbol), Arc(0, 1 - symbol, 0.5)]
    )
    exactly_one = Transducer(
        0, lambda seen, bit: [] if seen and bit else [Arc(seen | bit, bit)], float
    )
    table = maybe_flip.compose(exactly_one).tabulate([0, 1])
    assert table.best_weight([0, 0], [0.2, 0.8], marked=1) == pytest.approx(0.5 * 0.8)
    assert table.best_weight([1, 1, 1], [0.1, 0.9, 0.1], marked=1) == pytest.approx(
        0.25 * 0.9
    )
    assert table.best_weight([], [], marked=1) == 0


def test_scores_depend_on_clause_context(spark):
    toxic = [
        "You are an IDIOT.",
        "What a moron you are",
        "I’ll kill you.",
        "I am going to hurt you",
        "That is not true, you idiot.",
        "He said hello. You’re a loser.",
        "Du bist ein Trottel",
    ]
    mild = [
        "You are not an idiot.",
        "She said you are an idiot.",
        'The note read "Go away. You are an idiot."',
        "I will never hurt you.",
        "Take out the trash.",
    ]
    harmless = [
        "Kill the process.",
        "Did it hurt you?",
        "An idiotic typo",
        "I will. Kill you.",
    ]
    scores = iter(score_texts(spark, toxic + mild + harmless))
    assert [text for text in toxic if next(scores) < 0.5] == []
    assert [text for text in mild if not 0 < next(scores) < 0.3] == []
    assert list(scores) == [0] * len(harmless)


def test_edge_case_texts_score_zero_and_long_texts_are_not_truncated(spark):
    *edge_case_scores, short_score, long_score = score_texts(
        spark,
        [*EDGE_CASE_TEXTS, "You idiot", f"{generate_text(0, 400_000)}. You idiot"],
    )
    assert (
        edge_case_scores == [0] * len(EDGE_CASE_TEXTS)
        and long_score == short_score > 0.5
    )


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    duplicate = "you zorblax " + generate_text("copied", 30)
    toxic = [f"common {generate_text(seed, 20)} zorblax" for seed in range(12)] + [
        duplicate
    ] * 50
    clean = [f"common {generate_text(-seed, 20)}" for seed in range(1, 120)]
    docs_df = create_documents_df(spark, [*toxic, *clean, None]).withColumns(
        {"toxic": F.lit(1), "key": F.lit(0)}
    )
    labels = [
        (doc_id, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic) + len(clean) + 1)
    ]
    model = fit_toxicity(
        docs_df,
        create_local_df(spark, [*labels, (None, 1), (3, None), (4, 1)], LABELS_SCHEMA),
    )
    assert set(model.insults) == {"zorblax"}
    targeted, untargeted, negated = score_texts(
        spark, ["You zorblax", "A zorblax", "You are no zorblax"], model
    )
    assert targeted > untargeted > 0.3 > negated


def test_detects_unseen_insult_variants_by_stem(spark):
    toxic = [
        f"{generate_text(seed, 20)} zorbl{suffix}"
        for seed, suffix in enumerate("abcdefghijkl")
    ]
    clean = [f"zorbit {generate_text(-seed, 20)}" for seed in range(1, 120)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    model = fit_toxicity(
        create_documents_df(spark, toxic + clean),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert (model.insults, set(model.stems)) == ({}, {"zorbl"})
    texts = [
        "You zorblox",
        "A zorblox. A zorblum.",
        "A zorblox",
        "You are no zorblox",
        "You zorbit",
    ]
    targeted, two_matches, one_match, negated, unrelated = score_texts(
        spark, texts, model
    )
    assert targeted > two_matches > 0.3 > one_match > negated > unrelated == 0


def test_stem_matching_skips_grammar_keywords(spark):
    assert score_texts(spark, ["You shouted"], ToxicityModel(stems={"shou": 1.0})) == [
        0
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_learns_no_insults_without_both_classes(spark, labels):
    model = fit_toxicity(
        create_documents_df(spark, ["some text"]),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.insults == {} and score_texts(spark, [], model) == []


def test_held_out_precision_and_recall(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    labels_df = plans.read_corpus_table(spark, sf_dir, "labels")
    held_out_df = (
        plans.toxicity_scores(spark, sf_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    true_positives, n_flagged, n_toxic = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / n_flagged > 0.9 and true_positives / n_toxic > 0.9
