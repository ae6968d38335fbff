-- Run events no older than 30 days before the last event, plus undated events.
SELECT event_id, event_time FROM job_runs
WHERE event_time IS NULL
   OR event_time >= (SELECT max(event_time) FROM job_runs) - INTERVAL 30 DAY
