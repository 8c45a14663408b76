WITH counted AS (SELECT *, count(*) AS copies FROM person_events GROUP BY ALL),
loads AS (
    SELECT *, min(copies) FILTER (data_hora IS NOT NULL)
        OVER (PARTITION BY user_id, data_consulta) AS n_loads
    FROM counted
)
SELECT loads.* EXCLUDE (copies, n_loads)
FROM loads, range(if(data_hora IS NULL, 1, ceil(copies / n_loads))::BIGINT)
