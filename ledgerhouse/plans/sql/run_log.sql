-- One row per run from its events; redelivered events count once; Failed beats Success on ties.
WITH ev AS (SELECT DISTINCT job_id, job_name, event_time, status, rows_processed, error_message, load_id
            FROM job_runs),
ends AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC,
             CASE WHEN status = 'Failed' THEN 1 ELSE 0 END DESC, status DESC,
             rows_processed DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
    FROM ev WHERE status IN ('Success', 'Failed')) WHERE rn = 1),
runs AS (
  SELECT job_id, max(job_name) AS job_name,
         min(CASE WHEN status = 'Running' THEN event_time END) AS start_time
  FROM ev GROUP BY job_id)
SELECT r.job_id, r.job_name, r.start_time, e.event_time AS end_time,
       coalesce(e.status, 'Running') AS status, CAST(coalesce(e.rows_processed, 0) AS INTEGER) AS rows_processed,
       e.error_message
FROM runs r LEFT JOIN ends e ON r.job_id = e.job_id
