"""DuckDB SQL equivalents of the order reports."""

from tablelens.queries.common_sql import (
    IS_CLEAN,
    ORDER_COLUMNS,
    ORDER_VIEWS,
    PERIOD_START,
    fences,
)
from tablelens.queries.defaults import BULK_BUYER_SHOP, OVERPRICED_SHOP, SUSPECT_SHOPS
from tablelens.sources.tables import SCHEMAS

_WITH = f"""WITH RECURSIVE {ORDER_VIEWS},
populations(population) AS (VALUES ('all'), ('cleaned')),
members AS (SELECT * FROM populations JOIN loaded ON population = 'all' OR ({IS_CLEAN})),
shops AS (
    SELECT shop_id, count(*) AS n_amounts, avg(amount) AS mean_amount, median(amount) AS middle
    FROM priced GROUP BY shop_id),
inflated AS (
    SELECT * FROM shops, (SELECT 10 * median(mean_amount) AS threshold FROM shops)
    WHERE mean_amount > threshold),
blamed AS (
    SELECT * FROM (
        SELECT shop_id, NULL::BIGINT AS user_id, 'shop' AS cause, n_amounts, mean_amount
        FROM inflated WHERE middle > threshold
        UNION ALL
        SELECT shop_id, user_id, 'user', count(*), avg(amount)
        FROM inflated JOIN priced USING (shop_id) WHERE middle <= threshold AND user_id IS NOT NULL
        GROUP BY shop_id, user_id, threshold HAVING avg(amount) > threshold))"""

_NAIVE_AOV = "coalesce(sum(amount), 0) / nullif(count(order_id), 0) AS naive_aov"

_SUMMARY_STATS = """count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1_value, median(v) AS median_value,
    quantile_cont(v, 0.75) AS q3_value, max(v) AS max_value"""

_BOX_PLOT_COLUMNS = """count(*) AS n_amounts, q1, q2, q3, lower_fence, upper_fence,
    least(q1, min(amount) FILTER (amount >= lower_fence)) AS lower_whisker,
    greatest(q3, max(amount) FILTER (amount <= upper_fence)) AS upper_whisker,
    count(*) FILTER (amount < lower_fence OR amount > upper_fence) AS n_outliers"""

TABLE_INFO = _WITH + " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type,
        count(*) AS n_rows, count({field.name}) AS n_present
    FROM loaded""" for position, field in enumerate(SCHEMAS["shop_orders"], start=1))

COUNT_DISTINCT = _WITH + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct FROM loaded"
    for name in SCHEMAS["shop_orders"].names
)

DESCRIBE_TABLE = f"""{_WITH}
SELECT population, column_name, {_SUMMARY_STATS}
FROM (SELECT population, column_name,
        CASE column_name WHEN 'order_id' THEN order_id WHEN 'shop_id' THEN shop_id
            WHEN 'user_id' THEN user_id ELSE amount END AS v
    FROM populations LEFT JOIN members USING (population),
        (VALUES ('order_id'), ('shop_id'), ('user_id'), ('order_amount')) numeric(column_name))
GROUP BY population, column_name"""

DESCRIBE_COLUMN = f"""{_WITH}
SELECT 'order_amount' AS column_name, {_SUMMARY_STATS} FROM (SELECT amount AS v FROM loaded)"""

DUPLICATE_ROWS = f"""{_WITH}
SELECT {ORDER_COLUMNS} FROM loaded QUALIFY row_number() OVER (PARTITION BY {ORDER_COLUMNS}) > 1"""

PROJECT = (
    f"{_WITH} SELECT order_id, shop_id AS shop, order_amount AS amount FROM loaded"
)

FILTER_ROWS = (
    f"{_WITH} SELECT {ORDER_COLUMNS} FROM loaded WHERE shop_id = {OVERPRICED_SHOP}"
)

HEAD_ROWS = f"""{_WITH}
SELECT row_number() OVER (ORDER BY {ORDER_COLUMNS})::INT AS row_no, {ORDER_COLUMNS}
FROM loaded QUALIFY row_no <= 5"""

SORT_ROWS = f"""{_WITH}
SELECT row_number() OVER (ORDER BY order_amount DESC, {ORDER_COLUMNS}) AS row_no, {ORDER_COLUMNS}
FROM loaded"""

TOP_ORDERS = f"""{_WITH}
SELECT row_number() OVER (PARTITION BY shop_id ORDER BY order_amount DESC, {ORDER_COLUMNS})::INT
    AS row_no, {ORDER_COLUMNS}
FROM loaded WHERE shop_id IN {SUSPECT_SHOPS} QUALIFY row_no <= 20"""

EXCLUDE_KEYS = f"{_WITH} SELECT {ORDER_COLUMNS} FROM loaded WHERE {IS_CLEAN}"

NAIVE_AOV = f"{_WITH} SELECT count(*) AS n_rows, {_NAIVE_AOV} FROM loaded"

MEAN_VALUE = f"""{_WITH}
SELECT count(amount) AS n_amounts, avg(amount) AS mean_amount FROM loaded WHERE {IS_CLEAN}"""

MEDIAN_VALUE = f"""{_WITH}
SELECT count(amount) AS n_amounts, median(amount) AS median_amount FROM loaded WHERE {IS_CLEAN}"""

ROBUST_AOV_REPORT = f"""{_WITH}
SELECT population, count(order_id) AS n_rows, count(amount) AS n_amounts, {_NAIVE_AOV},
    avg(amount) AS mean_amount, median(amount) AS median_amount
FROM populations LEFT JOIN members USING (population) GROUP BY population"""

AOV_BY_GROUP = f"""{_WITH}
SELECT shop_id, count(amount) AS n_amounts, avg(amount) AS mean_amount
FROM loaded WHERE shop_id IS NOT NULL GROUP BY shop_id"""

AOV_BY_PERIOD = f"""{_WITH}
SELECT period_start, period_start + INTERVAL 30 DAY AS period_end, count(*) AS n_rows,
    coalesce(sum(amount), 0) AS amount_sum, {_NAIVE_AOV}
FROM (SELECT *, {PERIOD_START} AS period_start FROM loaded WHERE created_at IS NOT NULL)
GROUP BY period_start"""

ROLLING_AOV = f"""{_WITH}
SELECT DISTINCT shop_id, created_at::DATE AS order_date, count(*) OVER month AS n_rows,
    coalesce(fsum(amount) OVER month, 0) / count(*) OVER month AS naive_aov
FROM loaded WHERE shop_id IS NOT NULL AND created_at IS NOT NULL
WINDOW month AS (PARTITION BY shop_id ORDER BY created_at::DATE RANGE INTERVAL 29 DAY PRECEDING)"""

SPEND_BY_MEMBER = f"""{_WITH}
SELECT user_id, count(*) AS n_rows, coalesce(sum(amount), 0) AS total_spend
FROM loaded WHERE shop_id = {BULK_BUYER_SHOP} AND user_id IS NOT NULL GROUP BY user_id"""

DOMINANT_BUYERS = f"""{_WITH},
leaders AS (
    SELECT shop_id, user_id AS leader, sum(amount) AS user_spend
    FROM priced WHERE user_id IS NOT NULL GROUP BY shop_id, user_id
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY user_spend DESC, user_id) = 1)
SELECT shop_id, leader AS user_id, user_spend, sum(amount) AS shop_spend,
    avg(amount) AS mean_amount,
    avg(amount) FILTER (priced.user_id IS DISTINCT FROM leader) AS mean_without_user
FROM priced JOIN leaders USING (shop_id) GROUP BY shop_id, leader, user_spend"""

BOX_STATS = f"""{_WITH}
SELECT population, {_BOX_PLOT_COLUMNS}
FROM members JOIN ({fences("members", "population", "amount")}) USING (population)
WHERE amount IS NOT NULL GROUP BY population, q1, q2, q3, lower_fence, upper_fence"""

BOX_STATS_BY_GROUP = f"""{_WITH}
SELECT shop_id, {_BOX_PLOT_COLUMNS} FROM priced JOIN shop_fences USING (shop_id)
GROUP BY shop_id, q1, q2, q3, lower_fence, upper_fence"""

OUTLIER_ROWS = f"""{_WITH}
SELECT {ORDER_COLUMNS}, CASE WHEN amount < lower_fence THEN 'low' ELSE 'high' END AS side
FROM priced JOIN shop_fences USING (shop_id) WHERE amount < lower_fence OR amount > upper_fence"""

OUTLIER_GROUPS = (
    f"{_WITH} SELECT shop_id, n_amounts, mean_amount, threshold FROM inflated"
)

OUTLIER_ATTRIBUTION = f"{_WITH} SELECT * FROM blamed"

AUTO_CLEAN_AOV = f"""{_WITH},
sorted AS (
    SELECT *, CASE WHEN shop_id IN (SELECT shop_id FROM blamed WHERE cause = 'shop')
        OR user_id IN (SELECT user_id FROM blamed) THEN 'removed' ELSE 'cleaned' END AS part
    FROM loaded)
SELECT population, count(order_id) AS n_rows, avg(amount) AS mean_amount,
    median(amount) AS median_amount
FROM (VALUES ('all'), ('cleaned'), ('removed')) parts(population)
    LEFT JOIN sorted ON population IN ('all', part)
GROUP BY population"""

SHOP_SCORECARD = f"""{_WITH}
SELECT shop_id, count(*) AS n_rows, {_NAIVE_AOV}, median(amount) AS median_amount,
    count(*) FILTER (amount BETWEEN lower_fence AND upper_fence) AS n_inliers,
    avg(amount) FILTER (amount BETWEEN lower_fence AND upper_fence) AS inlier_mean
FROM loaded LEFT JOIN shop_fences USING (shop_id) WHERE shop_id IS NOT NULL GROUP BY shop_id"""

ITERATIVE_OUTLIER_TRIM = f"""{_WITH},
trims AS (
    SELECT shop_id, count(*) AS n_amounts, 0 AS n_rounds, list(amount) AS kept
    FROM priced GROUP BY shop_id
    UNION ALL
    SELECT shop_id, n_amounts, n_rounds + 1, inliers
    FROM (SELECT *, list_filter(kept,
            lambda a: a BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS inliers
        FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM trims))
    WHERE len(inliers) < len(kept))
SELECT shop_id, n_amounts, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean_kept,
    list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM trims QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY shop_id)"""
