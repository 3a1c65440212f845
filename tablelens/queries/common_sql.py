"""SQL expressions and CTEs shared by the DuckDB report queries."""

from tablelens.queries.defaults import BULK_BUYER, OVERPRICED_SHOP, PERIOD_ORIGIN

ORDER_COLUMNS = "order_id, shop_id, user_id, order_amount, created_at"

IS_CLEAN = f"user_id IS DISTINCT FROM {BULK_BUYER} AND shop_id IS DISTINCT FROM {OVERPRICED_SHOP}"

PERIOD_START = f"""(DATE '{PERIOD_ORIGIN}'
    + 30 * floor((created_at::DATE - DATE '{PERIOD_ORIGIN}') / 30)::INT)::TIMESTAMP"""


def parse_id_sql(expr: str) -> str:
    """Return a SQL expression that parses ``expr`` as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def entries(column: str) -> str:
    """Return a SQL expression that splits ``column`` on commas into trimmed, non-blank entries."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"""list_filter(list_transform(string_split(coalesce({column}, ''), ','),
        lambda e: regexp_replace(e, '^{whitespace}|{whitespace}$', '', 'g')), lambda e: e <> '')"""


def fences(table: str, key: str, value_col: str) -> str:
    """Return a SQL query that computes quartiles and IQR outlier fences per ``key``."""
    return f"""SELECT {key}, quantile_cont({value_col}, 0.25) AS q1, quantile_cont({value_col}, 0.5) AS q2,
        quantile_cont({value_col}, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {table} GROUP BY {key}"""


ORDER_VIEWS = f"""
loaded AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(order_amount) THEN order_amount END AS order_amount),
        CASE WHEN isfinite(order_amount) THEN order_amount END AS amount
    FROM shop_orders),
priced AS (SELECT * FROM loaded WHERE shop_id IS NOT NULL AND amount IS NOT NULL),
shop_fences AS ({fences("priced", "shop_id", "amount")})"""

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

DELIVERY_VIEWS = f"""
records AS (
    SELECT file_name, line_no, regexp_extract_all(line_text || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1) AS raw
    FROM order_csv_lines WHERE line_no <> 1 AND len(raw) = 5),
texts AS (
    SELECT file_name, line_no, place,
        CASE WHEN regexp_full_match(raw[place], '{_QUOTED_FIELD_PATTERN}') THEN raw[place][2:-2]
            ELSE raw[place] END AS field
    FROM records, range(1, 6) places(place)),
fields AS (
    SELECT *, field IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') AS missing,
        {parse_id_sql("field")} AS as_integer,
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+([.][0-9]+)?')
            THEN try_cast(field AS DOUBLE) END AS as_decimal,
        CASE WHEN regexp_full_match(field, '{_TIMESTAMP_PATTERN}') AND field NOT LIKE '0000%'
            THEN try_cast(field AS TIMESTAMP) END AS as_time
    FROM texts),
delivered AS (
    SELECT file_name, line_no,
        max(as_integer) FILTER (place = 1) AS order_id,
        max(as_integer) FILTER (place = 2) AS shop_id,
        max(as_integer) FILTER (place = 3) AS user_id,
        max(as_decimal) FILTER (place = 4) AS order_amount,
        max(as_time) FILTER (place = 5) AS created_at
    FROM fields GROUP BY file_name, line_no
    HAVING bool_and(missing OR CASE place WHEN 5 THEN as_time IS NOT NULL
        WHEN 4 THEN as_decimal IS NOT NULL ELSE as_integer IS NOT NULL END))"""

SCRIPT_VIEWS = f"""
scripts AS (
    SELECT *, execution_status IS DISTINCT FROM 'SUCCESS' AS is_pending,
        {entries("dependencies")} AS files,
        {entries("sql_dependencies")} AS parents,
        list_filter(list_transform(parents, lambda p: {parse_id_sql("p")}), lambda p: p IS NOT NULL) AS ids
    FROM sql_metadata),
pending AS (SELECT * FROM scripts WHERE is_pending),
file_entries AS (
    SELECT script_id, generate_subscripts(files, 1)::INT AS entry_no, unnest(files) AS file_name
    FROM scripts),
parent_entries AS (
    SELECT *, {parse_id_sql("entry_text")} AS parent_id
    FROM (SELECT script_id, generate_subscripts(parents, 1)::INT AS entry_no,
            unnest(parents) AS entry_text FROM scripts)),
completed AS (SELECT DISTINCT script_id FROM execution_history WHERE status = 'SUCCESS'),
present AS (
    SELECT * FROM folder_listings WHERE listed_at = (SELECT max(listed_at) FROM folder_listings)),
absent AS (
    SELECT DISTINCT script_id, file_name FROM file_entries ANTI JOIN present USING (file_name)),
unmet AS (
    SELECT DISTINCT e.script_id, parent_id
    FROM parent_entries e ANTI JOIN completed c ON c.script_id = parent_id),
supplied AS (SELECT * FROM pending ANTI JOIN absent USING (script_id)),
ready AS (SELECT * FROM supplied ANTI JOIN unmet USING (script_id))"""

REPORT_VIEWS = """
documents_of_runs AS (
    SELECT DISTINCT run_id, reported_at, script_id,
        CASE WHEN json_valid(report) THEN report END AS body
    FROM run_reports),
results AS (
    SELECT run_id, reported_at, script_id,
        (body ->> '$.state.life_cycle_state') = 'TERMINATED' AS is_terminated,
        CASE WHEN is_terminated AND (body ->> '$.state.result_state') = 'SUCCESS'
            THEN 'SUCCESS' ELSE 'FAILED' END AS status,
        coalesce(CASE WHEN json_type(body, '$.execution_duration') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.execution_duration' AS BIGINT) END, 0) AS execution_duration,
        CASE WHEN json_type(body, '$.state.state_message') = 'VARCHAR'
            THEN body ->> '$.state.state_message' ELSE '' END AS error_message
    FROM documents_of_runs WHERE json_type(body, '$.state.life_cycle_state') = 'VARCHAR'),
latest_results AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY reported_at DESC, run_id DESC) = 1),
first_successes AS (
    SELECT script_id AS parent_id, min(reported_at) AS succeeded_at
    FROM results WHERE status = 'SUCCESS' GROUP BY script_id),
updated AS (
    SELECT m.* REPLACE (
        coalesce(r.status, m.execution_status) AS execution_status,
        coalesce(r.reported_at, m.last_execution_time) AS last_execution_time,
        coalesce(r.execution_duration, m.execution_duration) AS execution_duration)
    FROM sql_metadata m LEFT JOIN latest_results r USING (script_id))"""
