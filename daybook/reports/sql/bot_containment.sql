WITH finished AS (
    SELECT coalesce(nullif(lower(trim(canal, ' ')), ''), '(none)') AS channel,
        coalesce(nullif(lower(trim(entrada, ' ')), ''), '(none)') AS entry_point,
        inicio_do_atendimento_humano IS NULL AND tempo_fila IS NULL AS contained,
        total_de_mensagens_do_bot
    FROM chat_sessions
    WHERE fim_atendimento IS NOT NULL
)
SELECT channel, entry_point, count(*) AS n_sessions, count(*) FILTER (contained) AS n_contained,
    n_contained / n_sessions AS contained_share,
    avg(total_de_mensagens_do_bot) FILTER (contained) AS mean_bot_messages
FROM finished
GROUP BY ROLLUP (channel, entry_point)
HAVING n_sessions > 0
