WITH calendar AS (
    SELECT user_id, unnest((
        SELECT generate_series(min(data_consulta), max(data_consulta), INTERVAL 1 DAY)
        FROM person_events
    ))::DATE AS data_consulta
    FROM (SELECT DISTINCT user_id FROM person_events)
),
days AS (
    SELECT user_id, data_consulta, count(e.user_id) AS n_rows
    FROM calendar LEFT JOIN person_events e USING (user_id, data_consulta)
    GROUP BY ALL
)
SELECT *, median(n_rows) OVER (PARTITION BY user_id, weekday(data_consulta)) AS usual_rows,
    if(n_rows < usual_rows, 'low', 'high') AS finding
FROM days
QUALIFY usual_rows >= 5 AND (n_rows <= usual_rows / 4 OR n_rows >= usual_rows * 2)
