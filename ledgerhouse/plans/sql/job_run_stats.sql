-- Daily duration statistics per job over finished runs, exact interpolated percentiles.
WITH ev AS (SELECT DISTINCT job_id, job_name, event_time, status, rows_processed, error_message, load_id FROM job_runs),
ends AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC,
             CASE WHEN status = 'Failed' THEN 1 ELSE 0 END DESC, status DESC,
             rows_processed DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
    FROM ev WHERE status IN ('Success', 'Failed')) WHERE rn = 1),
runs0 AS (
  SELECT job_id, max(job_name) AS job_name,
         min(CASE WHEN status = 'Running' THEN event_time END) AS start_time
  FROM ev GROUP BY job_id),
runs AS (
  SELECT r.job_id, r.job_name, r.start_time, e.event_time AS end_time, coalesce(e.status, 'Running') AS status,
         coalesce(e.rows_processed, 0) AS rows_processed,
         date_diff('millisecond', r.start_time, e.event_time) AS duration_ms
  FROM runs0 r LEFT JOIN ends e ON r.job_id = e.job_id)
SELECT job_name, CAST(start_time AS DATE) AS run_date, count(*) AS run_count,
       avg(duration_ms::DOUBLE) AS avg_duration_ms, min(duration_ms)::DOUBLE AS min_duration_ms,
       max(duration_ms)::DOUBLE AS max_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.99) AS p99_duration_ms,
       CAST(sum(rows_processed) AS BIGINT) AS total_rows
FROM runs WHERE status IN ('Success', 'Failed')
GROUP BY job_name, CAST(start_time AS DATE)
