from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from growthloom.llm.plans import read_corpus_table
from growthloom.sources.tables import create_local_df
from growthloom.sources.workspace import stage_as_parquet
from tests.llm.support import generate_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_english_text(seed: object, n_phrases: int) -> str:
    return " ".join(f"the {word} of that" for word in generate_words(seed, n_phrases))


def test_each_stage_cleans_target_documents_and_preserves_others(spark, sample_dir):
    passage = generate_english_text("passage", 30)
    # The documents and the email address are synthetic.
    texts = {
        -1: generate_english_text(1, 20_000),
        -2: "12345 ...",
        -3: None,
        -4: "",
        -5: generate_english_text(5, 100) + " and more",
        -6: generate_english_text(5, 100),
        -7: f"{generate_english_text(7, 40)}<{passage}>",
        -8: f"[{passage}]{generate_english_text(8, 40)}",
        -9: f"{generate_english_text(9, 20)} me@mail.test",
        None: generate_english_text(10, 20),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = read_corpus_table(spark, sample_dir).unionByName(
        create_local_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["block", "identity", "row", "kept", "length", "found"], F.lit(1))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = stage_as_parquet(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = dict(
            docs_df.filter("doc_id < 0 OR doc_id IS NULL")
            .select("doc_id", "text")
            .collect()
        )

    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (-2, -3, -4)
    }
    assert stage_outputs["language_id"] == expected
    del expected[-5]
    assert stage_outputs["near_duplicates"] == expected
    expected |= {
        -7: f"{generate_english_text(7, 40)}<>",
        -8: f"[]{generate_english_text(8, 40)}",
    }
    assert stage_outputs["repeated_passages"] == expected
    assert stage_outputs["personal_data"] == expected | {
        -9: f"{generate_english_text(9, 20)} [EMAIL]"
    }
    assert docs_df.filter("NOT n_chars <=> length(text) OR lang IS NULL").isEmpty()
    packed_doc_ids = (
        packing_stage(spark, docs_df, sample_dir).select(F.explode("doc_ids")).collect()
    )
    assert set(packed_doc_ids) == set(docs_df.select("doc_id").collect())


@pytest.mark.parametrize(
    "rows, n_sequences", [([], 0), ([(1, "some words", "en", "web", 10)], 1)]
)
def test_pipeline_runs_end_to_end_on_empty_and_single_row_input(
    spark, tmp_path, rows, n_sequences
):
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == n_sequences


def test_pipeline_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def drop_first_row(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.filter("id > 0")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs_df.filter("id > 1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first_row), ("second", fail_once)]
    )
    paths = [str(tmp_path), f"{tmp_path}/out"]
    spark.range(5).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(paths)
    corpus_pipeline.main(paths)
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\n"

    spark.range(5, 7).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.build(spark, *paths)["second"].count() == 5
