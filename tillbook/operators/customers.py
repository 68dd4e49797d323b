"""Sales aggregations by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from tillbook.functions.calendar import utc_date
from tillbook.functions.money import revenue_sum
from tillbook.functions.numbers import rounded_ratio
from tillbook.operators.ordering import top_groups


def customer_rfm(lines: DataFrame, k: int = 15) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics for the top ``k`` customers by spend.

    Average order value is per line, not per invoice. Lines with a null customer ID are excluded.
    """
    total_spend = revenue_sum(lines)
    measures = {
        "frequency": countDistinct("invoice_no"),
        "monetary_value": F.round(total_spend, 2),
        "last_purchase": utc_date(F.max("invoice_date")),
        "first_purchase": utc_date(F.min("invoice_date")),
        "avg_order_value": rounded_ratio(total_spend, count("*")),
    }
    customer_lines = lines.filter(col("customer_id").isNotNull())
    return top_groups(customer_lines, ["customer_id"], measures, k, by="monetary_value")
