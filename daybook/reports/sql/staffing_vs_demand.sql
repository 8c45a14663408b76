-- uses: state_spans
WITH pieces AS (
    SELECT slot_start, person,
        epoch(least(ended, slot_start + INTERVAL 30 MINUTE) - greatest(began, slot_start)) AS length
    FROM (FROM state_spans WHERE state = 'available' AND ended <= began + INTERVAL 16 HOUR),
        generate_series(time_bucket(INTERVAL 30 MINUTE, began), ended, INTERVAL 30 MINUTE)
            AS slots(slot_start)
    WHERE length > 0
    UNION ALL
    SELECT time_bucket(INTERVAL 30 MINUTE, primeira_mensagem_do_cliente), NULL, 0
    FROM chat_sessions
    WHERE primeira_mensagem_do_cliente IS NOT NULL AND tempo_fila IS NOT NULL
)
SELECT slot_start, sum(length) AS available_s, count(DISTINCT person) AS n_people,
    count(*) - count(person) AS n_queued,
    n_queued * 3600 / nullif(available_s, 0) AS sessions_per_staff_hour
FROM pieces
GROUP BY slot_start
