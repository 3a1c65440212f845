"""DuckDB SQL equivalents of the script reports."""

from tablelens.queries.common_sql import REPORT_VIEWS, SCRIPT_VIEWS

_WITH = f"""WITH RECURSIVE {SCRIPT_VIEWS},
edges AS (
    SELECT DISTINCT e.script_id, parent_id, c.is_pending AS child_pending,
        p.is_pending AS parent_pending
    FROM parent_entries e JOIN scripts c USING (script_id)
        JOIN scripts p ON p.script_id = parent_id),
waits AS (
    SELECT * FROM edges SEMI JOIN unmet USING (script_id, parent_id)
    WHERE child_pending AND parent_pending),
children AS (
    SELECT parent_id AS script_id, count(*) AS n_children,
        string_agg(edges.script_id::VARCHAR, ',' ORDER BY edges.script_id) AS downstream_scripts
    FROM edges WHERE child_pending AND parent_pending GROUP BY parent_id)"""

_SCHEDULE = """
schedule(script_id, run_level, earliest_start, earliest_finish, critical_parent)
USING KEY (script_id) AS (
    SELECT script_id, 0, 0::BIGINT, greatest(execution_duration, 0), NULL::BIGINT FROM ready
    UNION ALL
    SELECT s.script_id, max(p.run_level) + 1, max(p.earliest_finish),
        max(p.earliest_finish) + greatest(max(s.execution_duration), 0),
        first(p.script_id ORDER BY p.earliest_finish DESC, p.script_id)
    FROM supplied s JOIN unmet u USING (script_id)
        LEFT JOIN recurring.schedule p ON p.script_id = u.parent_id
        LEFT JOIN schedule latest ON latest.script_id = u.parent_id
    GROUP BY s.script_id HAVING count(p.script_id) = count(*) AND count(latest.script_id) > 0)"""


def _build_bfs_cte(seeds: str, edges: str) -> str:
    """Build a CTE that searches ``edges`` downstream, breadth-first, from ``(source, script_id)`` seeds."""
    return f"""reached(source, script_id, distance) USING KEY (source, script_id) AS (
        SELECT DISTINCT *, 0 FROM ({seeds})
        UNION ALL
        SELECT DISTINCT r.source, e.script_id, r.distance + 1
        FROM reached r JOIN {edges} e ON e.parent_id = r.script_id
            ANTI JOIN recurring.reached k ON k.source = r.source AND k.script_id = e.script_id)"""


def _build_level_summary_sql(level_alias: str) -> str:
    return f"""{_WITH}, {_SCHEDULE}
    SELECT run_level AS {level_alias}, count(*) AS n_scripts,
        sum(count(*)) OVER (ORDER BY run_level)::BIGINT AS total_released,
        (SELECT count(*) FROM pending) - total_released AS n_left
    FROM schedule GROUP BY run_level"""


NEW_FILES = """
SELECT file_name, size_bytes, modified_at FROM folder_listings
QUALIFY min(listed_at) OVER (PARTITION BY file_name) = max(listed_at) OVER ()"""

LEDGER_UPDATE = """
SELECT file_name, min(listed_at) = newest AS is_new, max(listed_at) = newest AS is_listed
FROM folder_listings, (SELECT max(listed_at) AS newest FROM folder_listings)
GROUP BY file_name, newest"""

TABLE_SCAN = "SELECT * FROM sql_metadata"

PENDING_SCRIPTS = (
    "SELECT * FROM sql_metadata WHERE execution_status IS DISTINCT FROM 'SUCCESS'"
)

SPLIT_NAMES = f"{_WITH} SELECT * FROM file_entries"

SPLIT_IDS = f"{_WITH} SELECT * FROM parent_entries"

JSON_LISTS = f"""{_WITH}
SELECT script_id, to_json(files)::VARCHAR AS files_json, to_json(ids)::VARCHAR AS parents_json,
    coalesce(array_to_string(files, ','), '') AS files_back,
    coalesce(array_to_string(ids, ','), '') AS parents_back
FROM scripts"""

METADATA_VALIDATION = rf"""{_WITH}
SELECT * FROM (
    SELECT script_id, 'no_path' AS issue, 1::BIGINT AS n_cases FROM scripts
    WHERE regexp_full_match(coalesce(script_path, ''), '[\t-\r\x{{85}}\pZ]*')
    UNION ALL
    SELECT script_id, 'invalid_parent', count(*) - count(parent_id)
    FROM parent_entries GROUP BY script_id
    UNION ALL
    SELECT script_id, 'unknown_parent', count(DISTINCT parent_id) FROM parent_entries
    WHERE parent_id NOT IN (SELECT script_id FROM scripts) GROUP BY script_id
    UNION ALL
    SELECT DISTINCT script_id, 'self_parent', 1 FROM parent_entries WHERE parent_id = script_id
    UNION ALL
    SELECT script_id, 'repeated_parent', count(parent_id) - count(DISTINCT parent_id)
    FROM parent_entries GROUP BY script_id
    UNION ALL
    SELECT script_id, 'repeated_file', count(*) - count(DISTINCT file_name)
    FROM file_entries GROUP BY script_id)
WHERE n_cases > 0"""

FILE_DEPS_MET = f"""{_WITH}
SELECT script_id, len(list_distinct(files)) AS n_files, count(file_name) AS n_missing,
    n_missing = 0 AS file_deps_met
FROM scripts LEFT JOIN absent USING (script_id) GROUP BY script_id, files"""

SCRIPT_DEPS_MET = f"""{_WITH}
SELECT script_id, count(DISTINCT parent_id) AS n_parents,
    count(DISTINCT parent_id) FILTER (parent_id NOT IN (SELECT * FROM completed)) AS n_unmet,
    count(DISTINCT entry_text) FILTER (parent_id IS NULL) AS n_invalid,
    n_unmet + n_invalid = 0 AS sql_deps_met
FROM scripts LEFT JOIN parent_entries USING (script_id) GROUP BY script_id"""

DOWNSTREAM_SCRIPTS = f"{_WITH} SELECT * FROM children"

DEPENDENCY_GRAPH = f"""{_WITH}
SELECT script_id, script_name, script_path,
    script_id NOT IN (SELECT script_id FROM absent) AS file_deps_met,
    coalesce(array_to_string(ids, ','), '') AS sql_deps,
    script_id NOT IN (SELECT script_id FROM unmet) AS sql_deps_met,
    script_id IN (SELECT script_id FROM ready) AS execution_ready,
    coalesce(downstream_scripts, '') AS downstream_scripts
FROM pending LEFT JOIN children USING (script_id)"""

READY_SCRIPTS = f"{_WITH} SELECT script_id, script_name, script_path FROM ready"

ALL_COMPLETE = f"""{_WITH}
SELECT count(*) AS n_pending, count(ready.script_id) AS n_ready,
    n_pending - n_ready AS n_blocked, n_ready = 0 AS all_complete
FROM pending LEFT JOIN ready USING (script_id)"""

BLOCKED_REASONS = f"""{_WITH}
SELECT * FROM (
    SELECT script_id, 'missing_file' AS reason, file_name AS dependency FROM absent
    UNION
    SELECT script_id, 'invalid_parent', entry_text FROM parent_entries WHERE parent_id IS NULL
    UNION
    SELECT u.script_id, CASE WHEN p.script_id IS NULL THEN 'unknown_parent'
        WHEN p.is_pending THEN 'pending_parent' ELSE 'unproven_parent' END, parent_id::VARCHAR
    FROM unmet u LEFT JOIN scripts p ON p.script_id = parent_id WHERE parent_id IS NOT NULL)
SEMI JOIN pending USING (script_id)"""

NEWLY_READY = f"""{_WITH}, {REPORT_VIEWS}
SELECT script_id, script_path, count(*) AS n_released_by
FROM supplied JOIN unmet USING (script_id) LEFT JOIN first_successes USING (parent_id)
WHERE script_id NOT IN (SELECT parent_id FROM first_successes)
GROUP BY script_id, script_path HAVING count(succeeded_at) = count(*)"""

READINESS_CHANGES = f"""{_WITH},
states AS (
    SELECT script_id, listed_at, count(*) - count(l.file_name) AS n_missing
    FROM (SELECT DISTINCT script_id, file_name, listed_at
            FROM file_entries SEMI JOIN pending USING (script_id) ANTI JOIN unmet USING (script_id),
                (SELECT DISTINCT listed_at FROM folder_listings))
        LEFT JOIN folder_listings l USING (file_name, listed_at)
    GROUP BY script_id, listed_at)
SELECT script_id, listed_at, n_missing = 0 AS is_ready, n_missing FROM states
QUALIFY is_ready <> lag(n_missing = 0) OVER (PARTITION BY script_id ORDER BY listed_at)"""

DEPENDENCY_LEVELS = f"""{_WITH}, {_SCHEDULE}
SELECT script_id, run_level FROM pending LEFT JOIN schedule USING (script_id)"""

LEVEL_SUMMARY = _build_level_summary_sql("run_level")

DEPENDENCY_WAVE_RUN = _build_level_summary_sql("wave")

CRITICAL_PATH = f"{_WITH}, {_SCHEDULE} SELECT * EXCLUDE (run_level) FROM schedule"

_LINEAGE = _build_bfs_cte("SELECT script_id AS source, script_id FROM scripts", "edges")

UPSTREAM_LINEAGE = f"""{_WITH}, {_LINEAGE}
SELECT script_id, source AS ancestor_id, distance FROM reached WHERE distance > 0"""

DEPENDENCY_CYCLES = f"""{_WITH}, {_LINEAGE}
SELECT a.script_id, min(a.source) AS cycle_id, count(*) AS cycle_size
FROM reached a JOIN reached b ON a.source = b.script_id AND a.script_id = b.source
GROUP BY a.script_id
HAVING count(*) > 1 OR a.script_id IN (SELECT script_id FROM edges WHERE script_id = parent_id)"""

INDEPENDENT_GROUPS = f"""{_WITH},
neighbours AS (SELECT unnest([script_id, parent_id]) AS a, unnest([parent_id, script_id]) AS b
    FROM waits),
lowest(script_id, group_id) USING KEY (script_id) AS (
    SELECT script_id, script_id FROM pending
    UNION ALL
    SELECT b, min(l.group_id)
    FROM lowest l JOIN neighbours ON a = l.script_id JOIN recurring.lowest k ON k.script_id = b
    WHERE l.group_id < k.group_id GROUP BY b)
SELECT script_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest"""

_MISSING_FILE_SEEDS = (
    "SELECT file_name, script_id FROM absent SEMI JOIN pending USING (script_id)"
)

MISSING_FILE_IMPACT = f"""{_WITH}, {_build_bfs_cte(_MISSING_FILE_SEEDS, "waits")}
SELECT source AS file_name, count(*) FILTER (distance = 0) AS n_direct, count(*) AS n_blocked
FROM reached GROUP BY source"""

_FAILED_SCRIPT_SEEDS = """SELECT script_id AS source, script_id
    FROM scripts ANTI JOIN completed USING (script_id) WHERE execution_status = 'FAILED'"""

FAILURE_IMPACT = f"""{_WITH}, {_build_bfs_cte(_FAILED_SCRIPT_SEEDS, "waits")}
SELECT source AS script_id, count(*) FILTER (distance = 1) AS n_direct, count(*) - 1 AS n_blocked,
    max(distance) AS max_distance
FROM reached GROUP BY source"""

_STALE_SCRIPT_SEEDS = """SELECT 0 AS source, script_id
    FROM scripts JOIN file_entries USING (script_id) JOIN present USING (file_name)
    WHERE NOT is_pending AND modified_at > last_execution_time"""

RERUN_SET = f"""{_WITH}, {_build_bfs_cte(_STALE_SCRIPT_SEEDS, "(SELECT * FROM edges WHERE NOT child_pending)")}
SELECT script_id, distance FROM reached"""

DEPENDENCY_CHECK_RUN = f"""{_WITH}
SELECT script_id, script_name, script_path, count(DISTINCT file_name) AS n_new_files
FROM ready LEFT JOIN (SELECT * FROM file_entries SEMI JOIN ({NEW_FILES}) USING (file_name))
    USING (script_id)
GROUP BY script_id, script_name, script_path"""

DEPENDENCY_REFRESH_CYCLE = f"""{_WITH}, {REPORT_VIEWS}
SELECT script_id,
    CASE WHEN NOT is_pending THEN 'done'
        WHEN script_id IN (SELECT script_id FROM ready) THEN 'ready'
        ELSE 'blocked' END AS state_before,
    CASE WHEN updated.execution_status = 'SUCCESS' THEN 'done'
        WHEN script_id IN (SELECT script_id FROM absent) OR script_id IN (
            SELECT script_id FROM unmet ANTI JOIN first_successes USING (parent_id)) THEN 'blocked'
        ELSE 'ready' END AS state_after
FROM scripts JOIN updated USING (script_id)"""
