"""DuckDB SQL equivalents of the reports on script runs."""

from tablelens.queries.common_sql import REPORT_VIEWS, fences

_WITH = f"WITH {REPORT_VIEWS}"

RUN_STATUS = f"""{_WITH}
SELECT run_id, reported_at, script_id, status IS NOT NULL AS is_usable, is_terminated, status,
    execution_duration, error_message
FROM documents_of_runs LEFT JOIN results USING (run_id, reported_at, script_id)"""

HISTORY_APPEND = f"""{_WITH}
SELECT * FROM execution_history
UNION ALL SELECT script_id, status, execution_duration, error_message, reported_at FROM results"""

STATUS_UPDATE = f"{_WITH} SELECT * FROM updated"

RECORD_RUN_RESULTS = f"""{_WITH}
SELECT script_id, execution_status, last_execution_time, execution_duration,
    (SELECT count(*) FROM execution_history h WHERE h.script_id = u.script_id)
        + (SELECT count(*) FROM results r WHERE r.script_id = u.script_id) AS n_history
FROM updated u"""

STATUS_REBUILD = """
WITH latest AS (
    SELECT * FROM execution_history WHERE execution_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY script_id
        ORDER BY execution_time DESC, status DESC, execution_duration DESC) = 1)
SELECT m.script_id, coalesce(status, execution_status) AS execution_status,
    coalesce(execution_time, m.last_execution_time) AS last_execution_time,
    coalesce(l.execution_duration, m.execution_duration) AS execution_duration,
    l.script_id IS NOT NULL AS repaired
FROM sql_metadata m LEFT JOIN latest l ON l.script_id = m.script_id
    AND execution_time > coalesce(m.last_execution_time, '-infinity'::TIMESTAMP)"""

COMPLETED_SCRIPTS = (
    "SELECT DISTINCT script_id FROM execution_history WHERE status = 'SUCCESS'"
)

LAST_SUCCESS = """
SELECT script_id, max(execution_time) AS last_execution
FROM execution_history WHERE status = 'SUCCESS' GROUP BY script_id"""

STATUS_CONFLICTS = """
SELECT script_id,
    CASE WHEN count(m.script_id) = 0 THEN 'unregistered'
        WHEN execution_status = 'SUCCESS' THEN 'unproven' ELSE 'reopened' END AS finding,
    count(status) AS n_attempts, count(*) FILTER (status = 'SUCCESS') AS n_successes
FROM sql_metadata m FULL JOIN execution_history USING (script_id)
GROUP BY script_id, execution_status
HAVING finding = 'unregistered' OR (finding = 'reopened') = (n_successes > 0)"""

RUN_STATISTICS = f"""
WITH errors AS (
    SELECT script_id, error_message AS top_error FROM execution_history
    WHERE status <> 'SUCCESS' AND error_message <> '' GROUP BY script_id, error_message
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY count(*) DESC, error_message) = 1)
SELECT script_id, count(*) AS n_attempts, count(*) FILTER (status <> 'SUCCESS') AS n_failed,
    avg(duration) AS mean_duration, median(duration) AS median_duration,
    count(execution_time) FILTER (status <> 'SUCCESS'
        AND (last_execution IS NULL OR execution_time > last_execution)) AS failures_since_success,
    top_error
FROM (SELECT *, CASE WHEN status = 'SUCCESS' AND execution_duration > 0
            THEN execution_duration::DOUBLE END AS duration FROM execution_history)
    LEFT JOIN ({LAST_SUCCESS}) USING (script_id) LEFT JOIN errors USING (script_id)
GROUP BY script_id, top_error"""

SLOW_RUNS = f"""
WITH measured AS (
    SELECT * FROM execution_history WHERE status = 'SUCCESS' AND execution_duration > 0)
SELECT script_id, execution_time, execution_duration, upper_fence
FROM measured JOIN ({fences("measured", "script_id", "execution_duration::DOUBLE")})
    USING (script_id)
WHERE execution_duration > upper_fence"""
