"""Question-service jobs over a folder of tables.

The ``questions`` table holds each asked question with the model's raw
completion. The batch jobs review those completions (extract, audit, explain),
rebuild the prompts, and run accepted SQL over the three stored tables.
Completions are replayed from the table, since no model runs here; pass a
model factory to ``question_answer_job`` to complete live.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import questions as q
from tidepool.schemas import STORED_TABLE_SCHEMAS
from tidepool.session import fresh_folder
from tidepool.sources.tables import read_table

JOBS_AT_ONCE = 8
STATEMENTS_PER_JOB = 32


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def extract_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL pulled out of each stored completion."""
    return _questions(spark, tables_dir).select("question_id", q.extract_sql(F.col("completion")).alias("sql"))


def audit_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and warnings of each extracted query."""
    sql = q.extract_sql(F.col("completion"))
    is_valid, warnings = q.audit_sql(F.col("sql"))
    return (
        _questions(spark, tables_dir).select("question_id", sql.alias("sql"))
        .select("question_id", is_valid.alias("is_valid"), warnings.alias("warnings"))
    )


def explain_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explanation text and confidence of each completion."""
    df = _questions(spark, tables_dir).select(
        "question_id", "completion", q.extract_sql(F.col("completion")).alias("sql")
    )
    explanation, confidence = q.explain_sql(F.col("completion"), F.col("sql"))
    return df.select("question_id", explanation.alias("explanation"), confidence.alias("confidence"))


def completion_review_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generated-query record of every stored completion."""
    return q.review_completions(_questions(spark, tables_dir))


def question_completions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's prompt and its completion (replayed from the recorded answers)."""
    prompts = q.build_prompts(_questions(spark, tables_dir), STORED_TABLE_SCHEMAS)
    done = q.complete_recorded(prompts.withColumnRenamed("completion", "recorded"))
    return done.select("question_id", "question", "prompt", "completion")


def register_stored_tables(spark: SparkSession, tables_dir: str) -> None:
    """Register the three stored tables as temporary views for generated SQL."""
    for name in STORED_TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def execute_reviewed(spark: SparkSession, reviewed: DataFrame) -> DataFrame:
    """Run each distinct accepted statement once and attach its rows to every question that produced it.

    Output: one row per (question, result row), or one row per question whose
    statement failed or returned nothing, with ``row_count`` per statement.
    Statements share jobs, of which a few run at a time; one that fails still affects
    its own questions only. A popular question repeats one statement; it runs once.
    """
    accepted = reviewed.where(F.col("is_valid") == F.lit(True))
    staging = fresh_folder(spark, "generated-sql-results")
    statements = [row.sql for row in accepted.select("sql").distinct().toLocalIterator()]
    shared = [statements[at:at + STATEMENTS_PER_JOB] for at in range(0, len(statements), STATEMENTS_PER_JOB)]
    # a folder each: jobs that append to one folder at a time would remove each other's files
    folders = [os.path.join(staging, f"statements={number}") for number in range(len(shared))]
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        list(pool.map(q.run_statements, repeat(spark), shared, folders))
    spark.createDataFrame([], q.RESULT_SCHEMA).write.parquet(os.path.join(staging, "statements=none"))
    results = spark.read.schema(q.RESULT_SCHEMA).parquet(staging)
    counts = results.groupBy("sql").agg(F.count("row_json").alias("row_count"), F.max("error").alias("error"))
    rows = results.select("sql", "row_json").where(F.col("row_json").isNotNull())
    answered = accepted.join(counts, "sql", "left").join(rows, "sql", "left")
    return answered.select(
        "question_id", "question", "sql", "is_valid", "warnings", "explanation", "confidence",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), "row_json", "error",
    )


def adhoc_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, row count and review fields of every accepted generated query, run over the stored tables."""
    register_stored_tables(spark, tables_dir)
    return execute_reviewed(spark, q.review_completions(_questions(spark, tables_dir)))


def question_answer_job(spark: SparkSession, tables_dir: str,
                        model_factory: Callable[[], q.CompletionModel] | None = None) -> DataFrame:
    """The whole question service as a batch: prompt, complete, extract, audit, explain, execute.

    With no ``model_factory`` the recorded completions are replayed.
    """
    register_stored_tables(spark, tables_dir)
    prompts = q.build_prompts(_questions(spark, tables_dir), STORED_TABLE_SCHEMAS)
    if model_factory is None:
        completed = q.complete_recorded(prompts.withColumnRenamed("completion", "recorded"))
    else:
        completed = q.complete(prompts.drop("completion"), model_factory)
    return execute_reviewed(spark, q.review_completions(completed))


def question_answer_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question service over the stored questions, replaying recorded completions."""
    return question_answer_job(spark, tables_dir)
