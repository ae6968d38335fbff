-- Jobs whose successful runs in the 7 days before the last event average above 5,000 ms.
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
SELECT job_name, count(*) AS run_count, CAST(trunc(sum(duration_ms) / count(duration_ms)) AS BIGINT) AS avg_ms,
       max(duration_ms) AS max_ms, min(duration_ms) AS min_ms, max(end_time) AS last_run
FROM runs
WHERE status = 'Success'
  AND start_time >= (SELECT max(event_time) FROM job_runs) - INTERVAL 7 DAY
GROUP BY job_name
HAVING CAST(trunc(sum(duration_ms) / count(duration_ms)) AS BIGINT) > 5000
