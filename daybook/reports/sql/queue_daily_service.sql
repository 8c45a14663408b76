-- uses: sessions_in_seconds
SELECT fila, primeira_mensagem_do_cliente::DATE AS session_date, count(*) AS n_sessions,
    count(inicio_do_atendimento_humano) AS n_handled,
    count(tempo_fila) FILTER (inicio_do_atendimento_humano IS NULL AND fim_atendimento IS NOT NULL)
        AS n_abandoned,
    avg(tempo_fila_s) AS mean_wait_s,
    list(tempo_fila_s ORDER BY tempo_fila_s NULLS LAST)[(9 * count(tempo_fila_s) + 9) // 10]
        AS p90_wait_s,
    avg(rating) AS mean_rating
FROM sessions_in_seconds
WHERE primeira_mensagem_do_cliente IS NOT NULL
GROUP BY ALL
