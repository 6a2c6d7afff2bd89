"""Reference SQL (DuckDB dialect) for the archive jobs in :mod:`taskpulse.plans.archive`.

Each constant states in plain SQL what the matching Spark job returns, over a
view named ``task_changes`` (and ``operator_statistics`` /
``department_statistics`` where used), with the time zone set to UTC.  The
test suite runs both and compares rows; the Spark jobs are the product.
"""

COUNTED = ("status IS NOT NULL AND department IS NOT NULL AND active IS NOT NULL "
           "AND change_dt IS NOT NULL")
SIGN = "CASE WHEN active THEN 1 ELSE -1 END"

SIGNED_COUNT_BY_STATUS_SQL = f"""
SELECT CAST(status AS INT) AS status, CAST(sum({SIGN}) AS BIGINT) AS count
FROM task_changes WHERE {COUNTED} GROUP BY 1
"""

OPERATOR_WINDOWS = f"""
SELECT date_trunc('minute', change_dt) AS window_start,
       date_trunc('minute', change_dt) + INTERVAL 1 MINUTE AS window_end,
       coalesce(operator, 'null') AS operator, CAST(status AS INT) AS status,
       CAST(sum({SIGN}) AS BIGINT) AS count
FROM task_changes WHERE {COUNTED} GROUP BY ALL
"""

DEPARTMENT_WINDOWS = f"""
SELECT date_trunc('minute', change_dt) AS window_start,
       date_trunc('minute', change_dt) + INTERVAL 1 MINUTE AS window_end,
       department, CAST(status AS INT) AS status,
       CAST(sum({SIGN}) AS BIGINT) AS count
FROM task_changes WHERE {COUNTED} GROUP BY ALL
"""

OPERATOR_WINDOW_STATS_SQL = OPERATOR_WINDOWS
DEPARTMENT_WINDOW_STATS_SQL = DEPARTMENT_WINDOWS

OPERATOR_WINDOW_STATS_COMPAT_SQL = f"""
SELECT * FROM ({OPERATOR_WINDOWS}) WHERE NOT contains(operator, '-') AND status >= 0
"""

DEPARTMENT_WINDOW_STATS_COMPAT_SQL = f"""
SELECT * FROM ({DEPARTMENT_WINDOWS}) WHERE department >= 0 AND status >= 0
"""

STATUS_WINDOW_TOTALS_SQL = f"""
SELECT date_trunc('minute', change_dt) AS window_start,
       date_trunc('minute', change_dt) + INTERVAL 1 MINUTE AS window_end,
       CAST(status AS INT) AS status, CAST(sum({SIGN}) AS BIGINT) AS count,
       count(*) AS changes
FROM task_changes WHERE {COUNTED} GROUP BY ALL
"""

WINDOW_ASSIGNMENT_SQL = """
SELECT task_no, change_dt, date_trunc('minute', change_dt) AS window_start,
       date_trunc('minute', change_dt) + INTERVAL 1 MINUTE AS window_end
FROM task_changes WHERE change_dt IS NOT NULL
"""

OPERATOR_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', change_dt) AS hour_start, coalesce(operator, 'null') AS operator,
       CAST(status AS INT) AS status, CAST(sum({SIGN}) AS BIGINT) AS count
FROM task_changes WHERE {COUNTED} GROUP BY ALL
"""

DEPARTMENT_DAILY_ROLLUP_SQL = f"""
SELECT CAST(change_dt AS DATE) AS day, department, CAST(status AS INT) AS status,
       CAST(sum({SIGN}) AS BIGINT) AS count, count(*) AS changes
FROM task_changes WHERE {COUNTED} GROUP BY ALL
"""

OPERATOR_SLIDING_STATS_SQL = f"""
SELECT w.window_start - INTERVAL 1 MINUTE * k AS window_start,
       w.window_start - INTERVAL 1 MINUTE * k + INTERVAL 30 MINUTE AS window_end,
       operator, status, CAST(sum(count) AS BIGINT) AS count
FROM ({OPERATOR_WINDOWS}) w, range(30) AS r(k)
GROUP BY ALL
"""

OPERATOR_LATEST_SQL = f"""
SELECT operator, status, arg_max(count, window_end) AS count, max(window_end) AS last_window_end
FROM ({OPERATOR_WINDOWS}) GROUP BY ALL
"""

DEPARTMENT_LATEST_SQL = f"""
SELECT department, status, arg_max(count, window_end) AS count, max(window_end) AS last_window_end
FROM ({DEPARTMENT_WINDOWS}) GROUP BY ALL
"""

OPERATOR_LATEST_AS_OF_SQL = f"""
SELECT operator, status, arg_max(count, window_end) AS count, max(window_end) AS last_window_end
FROM ({OPERATOR_WINDOWS}) WHERE window_end <= TIMESTAMP '2026-03-05 00:00:00' GROUP BY ALL
"""

DEPARTMENT_LATEST_AS_OF_SQL = f"""
SELECT department, status, arg_max(count, window_end) AS count, max(window_end) AS last_window_end
FROM ({DEPARTMENT_WINDOWS}) WHERE window_end <= TIMESTAMP '2026-03-05 00:00:00' GROUP BY ALL
"""


def _audit(windows: str, key: str) -> str:
    return f"""
SELECT {key}, status, arg_max(count, window_end) AS count,
       min(window_end) AS create_dt,
       max(window_end) FILTER (WHERE previous IS DISTINCT FROM count) AS update_dt
FROM (SELECT *, lag(count) OVER (PARTITION BY {key}, status ORDER BY window_end) AS previous
      FROM ({windows}))
GROUP BY ALL
"""


OPERATOR_AUDIT_TIMESTAMPS_SQL = _audit(OPERATOR_WINDOWS, "operator")
DEPARTMENT_AUDIT_TIMESTAMPS_SQL = _audit(DEPARTMENT_WINDOWS, "department")

OPERATOR_RUNNING_TOTAL_SQL = f"""
SELECT *, CAST(sum(count) OVER (PARTITION BY operator, status ORDER BY window_end
                                ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM ({OPERATOR_WINDOWS})
"""

DEPARTMENT_RUNNING_TOTAL_SQL = f"""
SELECT *, CAST(sum(count) OVER (PARTITION BY department, status ORDER BY window_end
                                ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM ({DEPARTMENT_WINDOWS})
"""

OPERATOR_KEY_GUARD_SQL = f"""
SELECT DISTINCT coalesce(operator, 'null') AS operator, CAST(status AS INT) AS status,
       NOT contains(coalesce(operator, 'null'), '-') AND status >= 0 AS kept
FROM task_changes WHERE {COUNTED}
"""

DEPARTMENT_KEY_GUARD_SQL = f"""
SELECT DISTINCT department, CAST(status AS INT) AS status, department >= 0 AND status >= 0 AS kept
FROM task_changes WHERE {COUNTED}
"""

CHECK_TABLE_CONSTRAINTS_SQL = f"""
SELECT * FROM (
  SELECT 'operator' AS dimension, operator AS member, status, count,
         CASE WHEN status < 0 THEN 'status' WHEN length(operator) > 32 THEN 'length' END AS violation
  FROM ({OPERATOR_LATEST_SQL})
  UNION ALL
  SELECT 'department', CAST(department AS VARCHAR), status, count,
         CASE WHEN status < 0 THEN 'status' END
  FROM ({DEPARTMENT_LATEST_SQL})
) WHERE violation IS NOT NULL
"""

DIMENSION_CONSISTENCY_CHECK_SQL = f"""
WITH op AS (
  SELECT window_start, status, sum(count) AS n FROM ({OPERATOR_WINDOW_STATS_COMPAT_SQL}) GROUP BY ALL
), dep AS (
  SELECT window_start, status, sum(count) AS n FROM ({DEPARTMENT_WINDOW_STATS_COMPAT_SQL}) GROUP BY ALL
)
SELECT coalesce(op.window_start, dep.window_start) AS window_start,
       coalesce(op.status, dep.status) AS status,
       CAST(coalesce(op.n, 0) AS BIGINT) AS operator_count,
       CAST(coalesce(dep.n, 0) AS BIGINT) AS department_count
FROM op FULL OUTER JOIN dep ON op.window_start = dep.window_start AND op.status = dep.status
WHERE coalesce(op.n, 0) <> coalesce(dep.n, 0)
"""

OPEN_WINDOWS_AT_END_SQL = f"""
WITH bound AS (
  SELECT max(change_dt) - INTERVAL 200 MILLISECOND AS b FROM task_changes WHERE {COUNTED}
)
SELECT * FROM (
  SELECT 'operator' AS dimension, window_start, window_end, operator AS member, status, count
  FROM ({OPERATOR_WINDOWS})
  UNION ALL
  SELECT 'department', window_start, window_end, CAST(department AS VARCHAR), status, count
  FROM ({DEPARTMENT_WINDOWS})
) WHERE window_end > (SELECT b FROM bound)
"""

HOT_OPERATOR_REPORT_SQL = f"""
WITH per AS (
  SELECT coalesce(operator, 'null') AS operator, count(*) AS changes
  FROM task_changes WHERE {COUNTED} GROUP BY 1
), total AS (SELECT sum(changes) AS t FROM per)
SELECT operator, changes, changes / (SELECT t FROM total) AS share
FROM per WHERE changes >= 0.01 * (SELECT t FROM total)
"""

HOT_DEPARTMENT_REPORT_SQL = f"""
WITH per AS (
  SELECT department, count(*) AS changes FROM task_changes WHERE {COUNTED} GROUP BY 1
), total AS (SELECT sum(changes) AS t FROM per)
SELECT department, changes, changes / (SELECT t FROM total) AS share
FROM per WHERE changes >= 0.02 * (SELECT t FROM total)
"""

COLLATION_COLLISION_REPORT_SQL = f"""
SELECT lower(rtrim(operator, ' ')) AS folded, list_sort(list(DISTINCT operator)) AS variants,
       count(*) AS changes
FROM task_changes WHERE {COUNTED} AND operator IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT operator) >= 2
"""

STALE_TABLE_KEYS_SQL = """
SELECT 'operator' AS dimension, operator AS member, status, count, update_dt
FROM operator_statistics
WHERE update_dt < (SELECT max(update_dt) FROM operator_statistics) - INTERVAL 24 HOUR
UNION ALL
SELECT 'department', CAST(department AS VARCHAR), status, count, update_dt
FROM department_statistics
WHERE update_dt < (SELECT max(update_dt) FROM department_statistics) - INTERVAL 24 HOUR
"""

STATUS_RUNNING_TOTAL_SQL = f"""
SELECT window_start, window_end, status, count,
       CAST(sum(count) OVER (PARTITION BY status ORDER BY window_end ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_total
FROM ({STATUS_WINDOW_TOTALS_SQL})
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH groups AS (
  SELECT change_dt,
         coalesce(list_sort(list(DISTINCT CAST(status AS INT)) FILTER (WHERE NOT active)), []) AS departed,
         coalesce(list_sort(list(DISTINCT CAST(status AS INT)) FILTER (WHERE active)), []) AS entered
  FROM task_changes WHERE {COUNTED} AND task_no IS NOT NULL
  GROUP BY task_no, change_dt
), moves AS (
  SELECT *, unnest(range(1, greatest(len(departed), len(entered)) + 1)) AS i FROM groups
)
SELECT CAST(change_dt AS DATE) AS day, departed[i] AS from_status, entered[i] AS to_status, count(*) AS moves
FROM moves
GROUP BY ALL
"""
