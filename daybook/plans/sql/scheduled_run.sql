-- uses: sessions_sync, events_rolling_refresh, events_month_refresh, requested_days
WITH figures(job, load, window_start, window_end, rows_loaded, rows_affected) AS (
    SELECT 'sessions_sync', 'sessions', DATE '2024-01-23', DATE '2024-01-30',
        (SELECT count(*) FROM sessions_staging_reload),
        count(*) FILTER (action IN ('insert', 'update'))
    FROM sessions_sync
    UNION ALL
    SELECT 'events_rolling_refresh', 'rolling', DATE '2024-01-24', DATE '2024-01-30',
        count(*) FILTER (origin = 'loaded'),
        (SELECT count(*) FROM person_events) - count(*) FILTER (origin = 'kept')
    FROM events_rolling_refresh
    UNION ALL
    SELECT 'events_month_refresh', 'monthly', DATE '2024-01-01', DATE '2024-01-31',
        count(*) FILTER (origin = 'loaded'),
        (SELECT count(*) FROM person_events) - count(*) FILTER (origin = 'kept')
    FROM events_month_refresh
),
counted AS (
    SELECT * EXCLUDE (load), (
        SELECT count(*) FROM requested_days d
        WHERE d.job = load AND outcome IN ('failed', 'missing')
    ) AS n_failed_days
    FROM figures
)
SELECT *, CASE
    WHEN job = 'sessions_sync' AND 'refused' IN (SELECT action FROM sessions_sync) THEN 'failed'
    WHEN job <> 'sessions_sync' AND n_failed_days > 0 THEN 'failed'
    ELSE 'success' END AS outcome
FROM counted
