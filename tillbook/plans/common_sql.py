"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

from __future__ import annotations


def rounded_ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build SQL to divide two amounts as integer cents, rounding half away from zero."""
    num_cents, denom_cents = (
        f"CAST(({amount}) * 100 AS HUGEINT)" for amount in (numerator, denominator)
    )
    scaled_ratio = f"(abs({num_cents}) * {2 * 10**places} + abs({denom_cents})) // nullif(2 * abs({denom_cents}), 0)"
    return f"CAST(sign({num_cents}) * sign({denom_cents}) * ({scaled_ratio}) AS DOUBLE) / {10**places}"


def utc_timestamp_sql(column: str) -> str:
    """Build SQL to convert a column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


CALENDAR = """
    CAST(hour(invoice_date) AS INT) AS hour_no,
    CAST(isodow(invoice_date) - 1 AS INT) AS day_of_week,
    dayname(invoice_date) AS day_name,
    CAST(month(invoice_date) AS INT) AS month_no,
    CAST(year(invoice_date) AS INT) AS year_no,
    CAST(weekofyear(invoice_date) AS INT) AS week_of_year,
    CAST(invoice_date AS DATE) AS sale_date,
    strftime(invoice_date, '%Y-%m') AS month_str"""

LINES = f"""
lines AS (
    SELECT *, quantity * unit_price AS amount, {CALENDAR}
    FROM (SELECT * REPLACE ({utc_timestamp_sql("invoice_date")} AS invoice_date) FROM invoice_lines)
),
sales AS (SELECT * FROM lines WHERE quantity > 0 AND unit_price > 0)"""

EXAMPLE_KEYS = "stock_code, country, year_no, month_no, week_of_year, day_of_week"

FIRST_DESCRIPTION = """
    first(description ORDER BY invoice_date, description) FILTER (description IS NOT NULL)"""

EXAMPLES = f"""{LINES},
examples AS (
    SELECT {EXAMPLE_KEYS},
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        CAST(sum(amount) AS DOUBLE) AS total_revenue,
        avg(unit_price) AS avg_unit_price,
        count(DISTINCT invoice_no) AS num_invoices,
        count(DISTINCT customer_id) AS unique_customers,
        {FIRST_DESCRIPTION} AS description
    FROM sales WHERE country IS NOT NULL GROUP BY {EXAMPLE_KEYS}
),
encoded AS (
    SELECT *,
        CAST(dense_rank() OVER (ORDER BY stock_code) - 1 AS INT) AS stock_code_idx,
        CAST(dense_rank() OVER (ORDER BY country) - 1 AS INT) AS country_idx
    FROM examples
)"""

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
ISO_TIME_PATTERN = r"'\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'"
US_TIME_PATTERN = r"'\d\d?/\d\d?/\d{4} \d\d?:\d\d'"


def number(expr: str) -> str:
    """Build SQL to parse a string as DOUBLE, or NULL if it is not a finite decimal number."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) AND isfinite({value}) THEN {value} END"


CLEAN_EXPORT = f"""
typed AS (
    SELECT invoice AS invoice_no, stock_code, description,
        TRY_CAST(trunc({number("quantity")}) AS BIGINT) AS quantity,
        CASE
            WHEN regexp_full_match(invoice_date, {ISO_TIME_PATTERN})
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(invoice_date, {US_TIME_PATTERN})
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
        END AS invoice_date,
        {number("price")} AS unit_price,
        TRY_CAST(trunc({number("customer_id")}) AS BIGINT) AS customer_id,
        country
    FROM raw_invoice_lines
),
clean AS (
    SELECT * FROM typed
    WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)"""

JSON_INTEGER = "'BIGINT', 'UBIGINT'"
JSON_NUMBER = f"{JSON_INTEGER}, 'DOUBLE'"
JSON_NUMBER_OR_TEXT = f"{JSON_NUMBER}, 'VARCHAR'"


def field(name: str, allowed_types: str = "'VARCHAR'") -> str:
    """Build SQL to extract a JSON ``body`` field as text, or NULL if its type is not allowed."""
    return f"CASE WHEN json_type(body, '$.{name}') IN ({allowed_types}) THEN body ->> '$.{name}' END"


MESSAGES = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM invoice_messages
),
sent AS (
    SELECT message_id, {utc_timestamp_sql("arrived_at")} AS arrived_at,
        {field("InvoiceNo")} AS invoice_no,
        {field("StockCode")} AS stock_code,
        {field("Description")} AS description,
        TRY_CAST({field("Quantity", JSON_INTEGER)} AS INT) AS quantity,
        CASE WHEN regexp_full_match({field("InvoiceDate")}, {ISO_TIME_PATTERN})
            THEN try_strptime({field("InvoiceDate")}, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
        CAST({field("UnitPrice", JSON_NUMBER)} AS DOUBLE) AS unit_price,
        {field("CustomerID", JSON_NUMBER_OR_TEXT)} AS customer_id,
        {field("Country")} AS country
    FROM bodies
),
parsed AS (SELECT *, quantity * unit_price AS revenue FROM sent),
kept AS (
    SELECT * FROM parsed
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
)"""

PREDICTIONS = """
usable AS (
    SELECT * FROM past_predictions
    WHERE isfinite(lr_prediction) AND isfinite(rf_prediction) AND isfinite(gbt_prediction)
),
models(position, model_name) AS (
    VALUES (1, 'Linear Regression'), (2, 'Random Forest'), (3, 'Gradient Boosting')
),
stacked AS (
    SELECT *, unnest([1, 2, 3]) AS position,
        unnest([lr_prediction, rf_prediction, gbt_prediction]) AS predicted
    FROM usable
),
residuals AS (
    SELECT *, total_quantity - predicted AS residual FROM models LEFT JOIN stacked USING (position)
),
metrics AS (
    SELECT position, model_name, count(residual) AS row_count,
        sqrt(avg(residual * residual)) AS rmse,
        avg(abs(residual)) AS mae,
        1 - avg(residual * residual) / nullif(var_pop(total_quantity), 0) AS r2,
        100 * avg(abs(residual) / greatest(total_quantity, 1)) AS mape,
        avg(residual) AS mean_residual,
        stddev_samp(residual) AS std_residual
    FROM residuals GROUP BY position, model_name
),
best AS (SELECT * FROM metrics ORDER BY rmse NULLS LAST, position LIMIT 1)"""


def weight(term: str) -> str:
    """Build SQL to look up a term's weight in the served model, defaulting to 0."""
    return f"coalesce((SELECT weight FROM served_weights WHERE term = '{term}'), 0)"


def prediction_sql(**feature_exprs: str) -> str:
    """Build SQL for the served model's unclipped prediction from one expression per feature."""
    weighted_terms = [
        f"{weight(name)} * ({expr})" for name, expr in feature_exprs.items()
    ]
    return " + ".join([weight("intercept"), *weighted_terms])


ANSWERS = f"""
arrays AS (
    SELECT request_id, CASE
        WHEN NOT json_valid(request_body) THEN NULL
        WHEN endpoint = '/predict' THEN '[' || request_body || ']'
        WHEN json_type(request_body) = 'ARRAY' THEN request_body
    END AS body
    FROM score_requests WHERE endpoint IN ('/predict', '/batch_predict')
),
lists AS (
    SELECT request_id, CASE
        WHEN body IS NOT NULL AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
            THEN json_extract(body, '$[*]')
        ELSE [NULL]
    END AS objects
    FROM arrays
),
items AS (
    SELECT request_id, CAST(generate_subscripts(objects, 1) - 1 AS INT) AS item_no,
        unnest(objects) AS item
    FROM lists
),
terms AS (
    SELECT request_id, item_no, item, weight * CASE
        WHEN item IS NULL THEN NULL
        WHEN term = 'intercept' THEN 1
        WHEN NOT json_exists(item, '/' || term) THEN 0
        WHEN json_type(item, '/' || term) IN ({JSON_NUMBER})
            THEN CAST(item ->> ('/' || term) AS DOUBLE)
    END AS product
    FROM items, served_weights
),
answers AS (
    SELECT request_id, item_no, item,
        CASE WHEN count(product) = count(*) AND isfinite(sum(product))
            THEN round(greatest(sum(product), 0), 2) END AS predicted_quantity,
        CASE WHEN predicted_quantity IS NULL THEN 'invalid' ELSE 'ok' END AS status
    FROM terms GROUP BY request_id, item_no, item
)"""
