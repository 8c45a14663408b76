-- uses: state_spans
WITH pieces AS (
    SELECT person, state, day::DATE AS work_date,
        epoch(least(ended, day + INTERVAL 1 DAY) - greatest(began, day)) AS length
    FROM state_spans, generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY) AS days(day)
    WHERE state <> 'offline' AND ended <= began + INTERVAL 16 HOUR
)
SELECT person, work_date, sum(if(state = 'available', length, 0)) AS available_s,
    sum(if(state = 'paused', length, 0)) AS paused_s
FROM pieces
WHERE length > 0
GROUP BY ALL
