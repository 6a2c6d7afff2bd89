"""Reference SQL (DuckDB) of the jobs on open tasks, with their default times."""

COUNTED = "status IS NOT NULL AND department IS NOT NULL AND active IS NOT NULL AND change_dt IS NOT NULL"

ROLL_OPEN_TASKS_SNAPSHOT_SQL = f"""
WITH changes AS (
  SELECT * FROM task_changes
  WHERE {COUNTED} AND task_no IS NOT NULL AND change_dt >= '2026-03-02' AND change_dt < '2026-03-08'
), activations AS (
  SELECT task_no, status, operator, department, since FROM open_tasks
  UNION ALL SELECT task_no, status, operator, department, change_dt FROM changes WHERE active
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY task_no ORDER BY since DESC, status DESC, operator NULLS LAST, department NULLS LAST) AS n
  FROM activations
)
SELECT task_no, status, operator, department, since FROM latest
WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM changes c WHERE NOT c.active AND c.task_no = latest.task_no
                            AND c.status = latest.status AND c.change_dt > latest.since)
"""

OPEN_TASKS_BY_STATUS_SQL = f"""
WITH moves AS (
  SELECT CAST(status AS INT) AS status, since AS moved, 1 AS sign, true AS stored FROM open_tasks
  UNION ALL
  SELECT CAST(status AS INT), change_dt, CASE WHEN active THEN 1 ELSE -1 END, false
  FROM (SELECT DISTINCT * FROM task_changes WHERE {COUNTED} AND change_dt >= '2026-03-02' AND change_dt < '2026-03-08')
), grid AS (
  SELECT status, unnest(range(TIMESTAMP '2026-03-02 00:01:00', TIMESTAMP '2026-03-08 00:01:00', INTERVAL 1 MINUTE)) AS minute_end
  FROM (SELECT DISTINCT status FROM moves)
), minutes AS (
  SELECT status, CASE WHEN stored THEN TIMESTAMP '2026-03-02 00:01:00' ELSE date_trunc('minute', moved) + INTERVAL 1 MINUTE END AS minute_end,
         sum(sign) AS net FROM moves GROUP BY ALL
)
SELECT minute_end, status, CAST(sum(coalesce(net, 0)) OVER (PARTITION BY status ORDER BY minute_end) AS BIGINT) AS tasks
FROM grid LEFT JOIN minutes USING (status, minute_end)
"""

OPERATOR_BACKLOG_SNAPSHOT_SQL = f"""
SELECT coalesce(operator, 'null') AS operator, CAST(status AS INT) AS status, CAST(sum(sign) AS BIGINT) AS tasks
FROM (SELECT operator, status, 1 AS sign FROM open_tasks
      UNION ALL
      SELECT operator, status, CASE WHEN active THEN 1 ELSE -1 END
      FROM (SELECT DISTINCT * FROM task_changes WHERE {COUNTED} AND change_dt >= '2026-03-02' AND change_dt < '2026-03-05'))
GROUP BY ALL
"""

TASK_STATUS_DURATIONS_SQL = f"""
WITH moments AS (
  SELECT DISTINCT task_no, CAST(status AS INT) AS status, change_dt, active FROM task_changes WHERE {COUNTED} AND task_no IS NOT NULL
), pairs AS (
  SELECT *, lead(change_dt) OVER w AS left_at, lead(active) OVER w AS next_active FROM moments
  WINDOW w AS (PARTITION BY task_no, status ORDER BY change_dt, active)
), stays AS (
  SELECT status, CAST(left_at AS DATE) AS day, date_diff('second', change_dt, left_at) AS seconds FROM pairs WHERE active AND NOT next_active
)
SELECT day, status, count(*) AS stays, CAST(avg(seconds) AS DOUBLE) AS avg_seconds,
       CAST(list_sort(list(seconds))[CAST((95 * count(*) + 99) // 100 AS BIGINT)] AS BIGINT) AS p95_seconds, max(seconds) AS max_seconds
FROM stays GROUP BY day, status
"""
