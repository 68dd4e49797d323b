"""Tests for ad hoc SQL and natural language questions. The malicious statements are synthetic."""

import pytest

from tests.comparing import rows
from tillbook.operators.adhoc import QueryRejectedError, run_sql
from tillbook.operators.questions import (
    UnknownQuestionError,
    answer_question,
    register_sales_view,
)


@pytest.fixture(autouse=True)
def sales_view(seven_lines):
    return register_sales_view(seven_lines)


def test_register_sales_view_returns_schema_description(sales_view):
    assert sales_view.startswith("sales(invoice_no string, ")
    assert sales_view.endswith(", sale_date date, month_str string)")


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW sales",
        "SELECT 1; DROP VIEW sales",
        "SELECT 1); DROP VIEW sales; (SELECT 1",
        "WITH t AS (SELECT 1) INSERT INTO sales SELECT * FROM t",
        "FROM sales INSERT INTO sales SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW sales'",
        "BEGIN DROP VIEW sales; END",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM (country) USING 'cat' AS (copy) FROM sales",
        "SELECT (SELECT reflect('java.lang.System', 'nanoTime'))",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
        "",
    ],
)
def test_rejects_sql_other_than_single_read_only_query(spark, sql):
    with pytest.raises(QueryRejectedError):
        run_sql(spark, sql)
    assert spark.table("sales").count() == 7


def test_allows_keyword_like_text_comments_and_trailing_semicolon(spark):
    sql = (
        "WITH t AS (SELECT 'DROP; it' AS created) -- a comment\nSELECT created FROM t;"
    )
    assert rows(run_sql(spark, sql)) == [("DROP; it",)]


def test_parameter_binding_prevents_sql_injection(spark):
    sql = "SELECT count(*) FROM sales WHERE country = :country"
    assert rows(run_sql(spark, sql, {"country": "UK"})) == [(4,)]
    assert rows(run_sql(spark, sql, {"country": "x' OR '1' = '1"})) == [(0,)]


@pytest.mark.parametrize(
    ("max_rows", "count"), [(20, 20), (3, 3), (99, 50), (None, 50)]
)
def test_max_rows_applies_after_query_limit(spark, max_rows, count):
    result = run_sql(
        spark, "SELECT id FROM range(100) ORDER BY id DESC LIMIT 50", None, max_rows
    )
    assert rows(result) == [(99 - index,) for index in range(count)]


def test_rounds_numbers_and_converts_nan_to_null(spark):
    sql = "SELECT 1.005 AS x, -2.675D AS x, double('NaN') AS `a.b`, float(1.005), 7, 'text'"
    result = run_sql(spark, sql)
    assert result.columns[:3] == ["x", "x", "a.b"]
    assert tuple(result.first()) == (1.01, -2.68, None, 1.01, 7, "text")


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("Total revenue by country", [("UK", 70), ("DE", 20), ("FR", 20), ("ES", 10)]),
        ("Show me revenue by year", [(2010, 40), (2011, 80)]),
        ("Monthly revenue trend", [("2011-03", 30), ("2011-01", 50), ("2010-12", 40)]),
        ("Sales by day of week", [("Tuesday", 50), ("Thursday", 40), ("Sunday", 30)]),
        ("Revenue in 2010", [(2010, 40)]),
        ("Revenue for UK", [("UK", 70)]),
        ("Revenue for UK by month", [("2011-01", 30), ("2010-12", 40)]),
        ("Total revenue for December", [(12, 40)]),
        ("Revenue for all countries", [(120,)]),
        (
            "Which are the top 1 best selling products by quantity?",
            [("C", "gamma", 10)],
        ),
        ("Top 2 customers by revenue", [(1, 60), (3, 20)]),
        ("How many unique customers are there?", [(4,)]),
        (
            "Average order value by month",
            [("2011-03", 15), ("2011-01", 25), ("2010-12", 20)],
        ),
        ("What is the busiest hour of the day for sales?", [(9, 3)]),
        ("products sold in december", [("A", 6), ("B", 1)]),
    ],
)
def test_answers_predefined_questions(seven_lines, question, answer):
    assert rows(answer_question(seven_lines, question)) == answer


@pytest.mark.parametrize(
    "question",
    [
        "Total revenue by country in 2011",
        "Revenue for last week",
        "Revenue for UK by product",
    ],
)
def test_rejects_question_with_unsupported_qualifier(seven_lines, question):
    with pytest.raises(UnknownQuestionError):
        answer_question(seven_lines, question)


def test_unmatched_questions_fall_back_to_llm_with_sql_validation(
    seven_lines, sales_view
):
    prompts = []

    # Stub the language model with a canned response.
    def stub_llm(prompt: str) -> str:
        prompts.append(prompt)
        return "```sql\nSELECT max(revenue) FROM sales\n```"

    assert rows(
        answer_question(seven_lines, "How big was the biggest line?", stub_llm)
    ) == [(30.0,)]
    assert sales_view in prompts[0] and "biggest line" in prompts[0]
    with pytest.raises(QueryRejectedError):
        answer_question(
            seven_lines, "Remove all records", lambda prompt: "DELETE FROM sales"
        )
