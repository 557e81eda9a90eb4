"""Pipeline from raw documents to training batches: language ID, quality filters, deduplication, PII masking, packing.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
schema, so nulls, duplicate rows and extra columns pass through unless a stage documents otherwise.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.execution.scratch import store_job_result
from tabprep.llm.language import UNDETERMINED, fit_languages, identify_languages
from tabprep.llm.near_duplicates import find_near_duplicates
from tabprep.llm.personal_data import find_personal_data
from tabprep.llm.queries import plan_batches, read_documents
from tabprep.llm.repetition import apply_quality_rules

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no known language covers at least half of the words, including those with no letters.

    The model is fitted on the ``lang`` column. If no document is labelled, only those with no letters are dropped.
    """
    model = fit_languages(docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(_wrap_row_in_struct(docs), model)
    return labelled.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    ).select("row.*")


def keep_varied_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or symbol-heavy."""
    return apply_quality_rules(_wrap_row_in_struct(docs)).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each near-duplicate cluster."""
    return find_near_duplicates(docs).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with type placeholders, and update ``n_chars`` where the text changed."""
    masked = find_personal_data(_wrap_row_in_struct(docs)).redacted()
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return masked.select(F.inline(F.array(updated_row)))


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches of similar-length sequences."""
    return plan_batches(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_varied_texts),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        stage_output = store_job_result(spark, partial(stage, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = stage_output.table, stage_output
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so that result columns cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")
