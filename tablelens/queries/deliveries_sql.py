"""DuckDB SQL equivalents of the reports on delivered CSV files."""

from tablelens.queries.common_sql import DELIVERY_VIEWS, IS_CLEAN, ORDER_COLUMNS

_WITH = f"WITH {DELIVERY_VIEWS}"

CSV_SCAN = f"{_WITH} SELECT file_name, {ORDER_COLUMNS} FROM delivered"

CSV_LOAD_AUDIT = f"""{_WITH}
SELECT file_name, count(*) FILTER (line_no <> 1) AS n_lines,
    count(*) FILTER (line_no <> 1 AND line_text = '') AS n_empty,
    count(delivered.line_no) AS n_valid, n_lines - n_empty - n_valid AS n_rejected,
    count(delivered.line_no) FILTER (order_id IS NULL OR shop_id IS NULL OR user_id IS NULL
        OR order_amount IS NULL OR created_at IS NULL) AS n_incomplete,
    coalesce(sum(order_amount), 0) AS amount_sum
FROM order_csv_lines LEFT JOIN delivered USING (file_name, line_no) GROUP BY file_name"""

CSV_COLUMN_TYPES = f"""{_WITH}
SELECT file_name, column_name,
    CASE count(field) WHEN 0 THEN 'string' WHEN count(as_integer) THEN 'bigint'
        WHEN count(as_decimal) THEN 'double' WHEN count(as_time) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(field) AS n_values
FROM (SELECT DISTINCT file_name, place, column_name FROM order_csv_lines,
        (VALUES (1, 'order_id'), (2, 'shop_id'), (3, 'user_id'), (4, 'order_amount'),
            (5, 'created_at')) names(place, column_name))
    LEFT JOIN (SELECT * FROM fields WHERE NOT missing) USING (file_name, place)
GROUP BY file_name, column_name"""

ORDER_VALUE_ANALYSIS = f"""{_WITH}
SELECT population, count(line_no) AS n_rows,
    n_rows - count(DISTINCT ({ORDER_COLUMNS})) FILTER (line_no IS NOT NULL) AS n_duplicates,
    count(DISTINCT shop_id) AS n_shops,
    coalesce(sum(order_amount), 0) / nullif(n_rows, 0) AS naive_aov,
    count(order_amount) AS n_amounts, avg(order_amount) AS mean_amount,
    stddev_samp(order_amount) AS std_amount, min(order_amount) AS min_amount,
    quantile_cont(order_amount, 0.25) AS q1_amount, median(order_amount) AS median_amount,
    quantile_cont(order_amount, 0.75) AS q3_amount, max(order_amount) AS max_amount
FROM (VALUES ('all'), ('cleaned')) populations(population)
    LEFT JOIN delivered ON population = 'all' OR ({IS_CLEAN})
GROUP BY population"""
