"""DuckDB reference SQL for the model evaluation queries."""

from tillbook.plans.common_sql import PREDICTIONS, rounded_ratio_sql

_OF_BEST = "residuals WHERE model_name = (SELECT model_name FROM best) AND residual IS NOT NULL"

REGRESSION_METRICS = f"WITH {PREDICTIONS} SELECT * EXCLUDE (position) FROM metrics"

MODEL_SELECTION_GATE = f"""
WITH {PREDICTIONS}
SELECT model_name, r2, rmse, coalesce(r2 >= 0.8, false) AS r2_passed,
    coalesce(rmse <= 200, false) AS rmse_passed,
    IF(r2_passed AND rmse_passed, 'passed', 'failed') AS validation_status
FROM best"""

RESIDUAL_HISTOGRAM = f"""
WITH {PREDICTIONS},
spans AS (
    SELECT model_name, IF(min(residual) = max(residual), 0.5, 0) AS margin,
        min(residual) - margin AS low, (max(residual) + margin - low) / 50 AS width,
        avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual
    FROM residuals WHERE residual IS NOT NULL GROUP BY model_name
),
counts AS (
    SELECT model_name, least(floor((residual - low) / width) + 1, 50) AS bin_no, count(*) AS n
    FROM residuals JOIN spans USING (model_name) GROUP BY 1, 2
)
SELECT model_name, CAST(bin_no AS INT) AS bin_no, low + width * (bin_no - 1) AS lower_edge,
    low + width * bin_no AS upper_edge, coalesce(n, 0) AS row_count, mean_residual, std_residual
FROM (SELECT *, unnest(range(1, 51)) AS bin_no FROM spans)
LEFT JOIN counts USING (model_name, bin_no)"""

ERROR_BY_COUNTRY = f"""
WITH {PREDICTIONS}
SELECT country, model_name, avg(abs(residual)) AS mae, avg(total_quantity) AS mean_demand,
    count(*) AS row_count
FROM {_OF_BEST} GROUP BY country, model_name ORDER BY row_count DESC, country LIMIT 10"""

WEEKLY_ACTUAL_VS_PREDICTED = f"""
WITH {PREDICTIONS}
SELECT year_no, week_of_year, printf('%d-W%02d', year_no, week_of_year) AS week_label, model_name,
    CAST(sum(total_quantity) AS BIGINT) AS actual, sum(predicted) AS predicted
FROM {_OF_BEST} GROUP BY year_no, week_of_year, model_name"""

PREDICTION_ACCURACY = f"""
WITH {PREDICTIONS}
SELECT country, count(*) AS prediction_count,
    {rounded_ratio_sql("sum(total_quantity)", "count(*)")} AS avg_actual,
    round(avg(lr_prediction), 2) AS avg_lr,
    round(avg(rf_prediction), 2) AS avg_rf,
    round(avg(gbt_prediction), 2) AS avg_gbt,
    round(avg(abs(total_quantity - lr_prediction)), 2) AS lr_mae,
    round(avg(abs(total_quantity - rf_prediction)), 2) AS rf_mae,
    round(avg(abs(total_quantity - gbt_prediction)), 2) AS gbt_mae
FROM usable GROUP BY country ORDER BY prediction_count DESC, country LIMIT 10"""
