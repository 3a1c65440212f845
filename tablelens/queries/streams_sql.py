"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from tablelens.queries.common_sql import (
    DELIVERY_VIEWS,
    IS_CLEAN,
    ORDER_COLUMNS,
    ORDER_VIEWS,
    PERIOD_START,
    REPORT_VIEWS,
    SCRIPT_VIEWS,
)

READINESS_ON_ARRIVAL = f"""WITH {SCRIPT_VIEWS},
never_arrived AS (SELECT * FROM file_entries ANTI JOIN folder_listings USING (file_name))
SELECT *, file_deps_met AND sql_deps_met AS execution_ready
FROM (SELECT script_id, count(DISTINCT file_name) AS n_missing, n_missing = 0 AS file_deps_met,
        script_id NOT IN (SELECT script_id FROM unmet) AS sql_deps_met
    FROM pending LEFT JOIN never_arrived USING (script_id) GROUP BY script_id)"""

STREAM_RUN_RESULTS = f"""WITH {REPORT_VIEWS}
SELECT script_id, execution_status, last_execution_time, u.execution_duration,
    count(status) AS n_recorded, count(*) FILTER (status = 'FAILED') AS n_failed
FROM updated u LEFT JOIN results USING (script_id) GROUP BY ALL"""

STREAM_SCRIPT_RELEASE = f"""WITH {SCRIPT_VIEWS}, {REPORT_VIEWS}
SELECT script_id, max(succeeded_at) AS released_at
FROM supplied JOIN unmet USING (script_id) LEFT JOIN first_successes USING (parent_id)
GROUP BY script_id HAVING count(succeeded_at) = count(*)"""

STREAM_SHOP_AOV = f"""WITH {ORDER_VIEWS}
SELECT shop_id, {PERIOD_START} AS period_start, count(*) AS n_rows,
    coalesce(sum(amount), 0) / count(*) AS naive_aov,
    avg(amount) FILTER ({IS_CLEAN}) AS cleaned_mean
FROM loaded WHERE shop_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""

STREAM_ORDER_INGEST = (
    f"WITH {DELIVERY_VIEWS} SELECT DISTINCT {ORDER_COLUMNS} FROM delivered"
)

STREAM_OUTLIER_ALERTS = f"""WITH {DELIVERY_VIEWS}, {ORDER_VIEWS}
SELECT {ORDER_COLUMNS}, lower_fence, upper_fence FROM delivered JOIN shop_fences USING (shop_id)
WHERE order_amount < lower_fence OR order_amount > upper_fence"""
