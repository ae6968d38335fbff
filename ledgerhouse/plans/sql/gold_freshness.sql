-- Order changes per day by the time until a successful full run had loaded them.
WITH runs AS (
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
  FROM runs r LEFT JOIN ends e ON r.job_id = e.job_id),
changes AS (
  SELECT 'sage' AS source_system, LastModified AS changed_at, landed_at FROM (SELECT DISTINCT * FROM sage_orders WHERE OrderID IS NOT NULL)
  UNION ALL
  SELECT 'sap', MODIFIED_TS, landed_at FROM (SELECT DISTINCT * FROM sap_orders WHERE VBELN IS NOT NULL)),
loaded AS (
  SELECT *, (SELECT min(end_time) FROM runs r WHERE r.job_name = 'full_run' AND r.status = 'Success'
             AND r.start_time >= c.landed_at) AS loaded_at FROM changes c)
SELECT CAST(changed_at AS DATE) AS change_date, source_system, count(*) AS change_count,
       count(*) FILTER (loaded_at <= changed_at + INTERVAL 4 HOUR) AS on_time_count,
       count(*) FILTER (loaded_at > changed_at + INTERVAL 4 HOUR) AS late_count,
       count(*) FILTER (loaded_at IS NULL) AS waiting_count,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(changed_at)) / 60000000) AS BIGINT) AS max_delay_minutes
FROM loaded GROUP BY ALL
