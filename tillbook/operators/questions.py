"""Natural-language questions about sales, each answered by one read-only query.

Common questions map to saved SQL. Others fall back to a language model, if the caller provides
one. In both cases the SQL is executed through ``run_sql``, so it cannot modify anything.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.operators.adhoc import MAX_ROWS, describe_view, register_views, run_sql
from tillbook.operators.lines import with_calendar, with_revenue

log = logging.getLogger(__name__)

SALES_VIEW = "sales"

MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_PER = r"(?:by|per|for each)"
_MONEY = r"(?:total )?(?:revenue|sales)"

# Optional leading words that do not affect a question's meaning.
QUESTION_PREFIX_PATTERN = (
    r"(?:(?:what|which) (?:is|are) |show (?:me )?|list )?(?:the )?"
)

# Maps each question's regex to its SQL. Named groups become the query's parameters.
SAVED_QUESTIONS = {
    rf"{_MONEY} {_PER} country": """
        SELECT country, sum(revenue) AS revenue FROM sales
        GROUP BY country ORDER BY revenue DESC, country""",
    rf"{_MONEY} {_PER} year": """
        SELECT year_no, sum(revenue) AS revenue FROM sales GROUP BY year_no ORDER BY year_no""",
    rf"{_MONEY} {_PER} month|monthly {_MONEY}(?: trend)?": """
        SELECT month_str, sum(revenue) AS revenue FROM sales
        GROUP BY month_str ORDER BY month_str DESC""",
    rf"{_MONEY} {_PER} (?:day of (?:the )?week|weekday)": """
        SELECT day_name, sum(revenue) AS revenue FROM sales
        GROUP BY day_of_week, day_name ORDER BY day_of_week""",
    rf"{_MONEY} (?:for|in) (?P<year>\d{{4}})": """
        SELECT year_no, sum(revenue) AS revenue FROM sales
        WHERE year_no = int(:year) GROUP BY year_no""",
    rf"{_MONEY} (?:for|in) (?P<month>{MONTHS})": """
        SELECT month_no, sum(revenue) AS revenue FROM sales
        WHERE month_no = month(to_date(:month, 'MMMM')) GROUP BY month_no""",
    rf"{_MONEY}(?: (?:for|in) all countries)?": """
        SELECT sum(revenue) AS revenue FROM sales""",
    rf"{_MONEY} (?:for|in) (?P<country>.+) {_PER} month": """
        SELECT month_str, sum(revenue) AS revenue FROM sales
        WHERE country = :country GROUP BY month_str ORDER BY month_str DESC""",
    rf"{_MONEY} (?:for|in) (?P<country>.+)": """
        SELECT country, sum(revenue) AS revenue FROM sales
        WHERE country = :country GROUP BY country""",
    r"top (?P<rows>\d+) best[ -]selling products(?: by quantity)?": """
        SELECT stock_code, description, sum(quantity) AS total_quantity FROM sales
        GROUP BY stock_code, description
        ORDER BY total_quantity DESC, stock_code, description NULLS LAST LIMIT int(:rows)""",
    r"top (?P<rows>\d+) customers(?: by revenue)?": """
        SELECT customer_id, sum(revenue) AS revenue FROM sales WHERE customer_id IS NOT NULL
        GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT int(:rows)""",
    r"how many (?:unique |distinct )?customers(?: are there)?": """
        SELECT count(DISTINCT customer_id) AS customer_count FROM sales""",
    rf"average order value {_PER} month": """
        SELECT month_str, try_divide(sum(revenue), count(DISTINCT invoice_no)) AS avg_order_value
        FROM sales GROUP BY month_str ORDER BY month_str DESC""",
    r"busiest hour(?: of (?:the )?day)?(?: for sales)?": """
        SELECT hour_no, count(*) AS line_count FROM sales
        GROUP BY hour_no ORDER BY line_count DESC, hour_no LIMIT 1""",
    rf"products sold in (?P<month>{MONTHS})": """
        SELECT stock_code, sum(quantity) AS total_quantity FROM sales
        WHERE month_no = month(to_date(:month, 'MMMM')) AND quantity > 0 AND unit_price > 0
        GROUP BY stock_code ORDER BY total_quantity DESC, stock_code""",
}

PROMPT_TEMPLATE = """\
Answer the question below with a single Spark SQL query, and reply with nothing but that query.
It may read this view, which has one row per invoice line: {view}
Question: {question}"""


class UnknownQuestionError(ValueError):
    """Raised when a question matches no saved query and no language model is provided."""


def register_sales_view(lines: DataFrame) -> str:
    """Register the sales view with revenue and calendar columns, and return its description."""
    register_views({SALES_VIEW: with_calendar(with_revenue(lines))})
    description = describe_view(lines.sparkSession, SALES_VIEW)
    log.info("registered %s", description)
    return description


def answer_question(
    lines: DataFrame,
    question: str,
    language_model: Callable[[str], str] | None = None,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """Answer a question about ``lines``. ``language_model`` maps a prompt to its response.

    A saved pattern must match the whole question, so a qualifier such as "in 2011" is never
    ignored. A captured country name is accepted only if it appears in ``lines``.
    """
    view_description = register_sales_view(lines)
    normalized = " ".join(question.split()).rstrip("?.")
    for pattern, sql in SAVED_QUESTIONS.items():
        match = re.fullmatch(
            f"{QUESTION_PREFIX_PATTERN}(?:{pattern})", normalized, re.IGNORECASE
        )
        if match and _is_known_country(match.groupdict().get("country"), lines):
            return run_sql(lines.sparkSession, sql, match.groupdict(), max_rows)
    if language_model is None:
        raise UnknownQuestionError(f"there is no saved query for {question!r}")
    response = language_model(
        PROMPT_TEMPLATE.format(view=view_description, question=question)
    )
    return run_sql(
        lines.sparkSession, re.sub(r"```\w*", "", response), max_rows=max_rows
    )


def _is_known_country(country: str | None, lines: DataFrame) -> bool:
    return country is None or not lines.filter(lines.country == country).isEmpty()
