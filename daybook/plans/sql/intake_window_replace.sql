WITH bad AS (
    SELECT DISTINCT user_id, data_consulta
    FROM event_intake
    WHERE NOT regexp_full_match(ramal, '-?[0-9]{1,18}')
        OR strftime(try_strptime(data_hora, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S')
            IS DISTINCT FROM data_hora
)
SELECT e.*, 'kept' AS origin
FROM person_events e LEFT JOIN bad USING (user_id, data_consulta)
WHERE bad.user_id IS NOT NULL OR data_hora IS NULL
    OR data_hora::DATE NOT BETWEEN '2024-01-24' AND '2024-01-30'
UNION ALL
SELECT * REPLACE (
        try_strptime(data_hora, '%d/%m/%Y %H:%M:%S') AS data_hora,
        try_cast(ramal AS BIGINT) AS ramal
    ), 'loaded'
FROM event_intake ANTI JOIN bad USING (user_id, data_consulta)
