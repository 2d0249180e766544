"""Generated SQL: extraction in every wrapping, audit rules, explanations and execution."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidepool.plans import questions as qp


def test_prompts_carry_schemas_and_question(spark):
    rows = qp.question_completions_query(spark, data_dir("odd")).collect()
    assert rows and all("subscriber_stats(timestamp TIMESTAMP" in r.prompt and r.question in r.prompt for r in rows)


def test_live_model_path(spark):
    def factory():
        def model(prompts):
            # made-up model answers for the test
            return ["```sql\nSELECT COUNT(*) AS n FROM subscriber_stats WHERE timestamp > now() LIMIT 1\n```"
                    for _ in prompts]
        return model

    out = qp.question_answer_job(spark, data_dir("odd"), model_factory=factory).collect()
    assert out and all(r.is_valid and r.error is None and r.row_count == 1 for r in out)


def test_adhoc_reports_errors_per_statement(spark):
    out = qp.adhoc_sql_query(spark, data_dir("sf0.01")).collect()
    assert any(r.error for r in out)
    ok = [r for r in out if r.error is None and r.row_json is not None]
    assert ok and all(r.row_count >= 1 for r in ok)
