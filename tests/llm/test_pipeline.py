"""Test the pipeline stages with targeted inputs, edge-case rows and task failures. All PII here is synthetic."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tabprep.execution.scratch import store
from tabprep.llm.queries import BYTE_PAIR_VOCABULARY
from tabprep.llm.tokens import load_encoding, vocabulary_path
from tests.llm.made_up_texts import (
    SYLLABLES,
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def die_on_first_attempt(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("executor lost")


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path):
    langs = [*SYLLABLES] * 10
    clean_texts = [generate_text(n, 100, lang) for n, lang in enumerate(langs)]
    rejected_texts = [
        " ".join(map(str, range(100))),
        " ".join(generate_text(50, 30, lang) for lang in SYLLABLES),
        generate_text(51, 20),
        f"{generate_text(52, 10)} " * 10,
        clean_texts[0],
        replace_words(clean_texts[3], {50}),
    ]
    pii_text = f"{generate_text(53, 80)} jo.12@mail.example"
    df = make_documents(
        spark, [*clean_texts, pii_text, *rejected_texts], langs=langs + [None] * 7
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    encoding = load_encoding(vocabulary_path(BYTE_PAIR_VOCABULARY))
    lengths = [
        len(encoding.encode_ordinary(text)) + 1
        for text in (*clean_texts, f"{generate_text(53, 80)} [EMAIL]")
    ]
    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(batches_df.select("doc_id", "length").collect()) == list(
        enumerate(lengths)
    )


def test_stages_handle_edge_case_rows_with_task_retries(spark):
    df = store(
        with_conflicting_columns(
            make_edge_case_documents(spark).union(
                make_documents(spark, ["at 10.0.0.1"], [50])
            )
        )
    ).table
    struct_df = df.select(F.struct("*").alias("row"))
    flaky_df = struct_df.mapInArrow(die_on_first_attempt, struct_df.schema).select(
        "row.*"
    )
    results = {
        name: store(stage(spark, flaky_df, "")).table
        for name, stage in corpus_pipeline.STAGES
    }
    batches_df = results.pop("packing")
    assert {name: stage_df.count() for name, stage_df in results.items()} == {
        "language_id": 13,
        "quality_rules": 6,
        "near_dedup": 15,
        "pii": 18,
    }
    for name, stage_df in results.items():
        assert stage_df.dtypes == df.dtypes
        assert_only_results_replace_columns(stage_df)
        assert stage_df.exceptAll(df).select("text", "n_chars").collect() == (
            [("at [IP]", 7)] if name == "pii" else []
        )
    assert batches_df.filter("part = 0").count() == 18


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    df = make_documents(spark, ["word", "12", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_identified_languages(spark, df, "").collect()
    ] == ["word"]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents(spark, []), ""
        ).collect()
        == []
    )
