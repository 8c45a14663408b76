-- uses: staging_merge_upsert
WITH summaries AS (
    SELECT action IS NOT NULL AS is_new, fila, primeira_mensagem_do_cliente::DATE AS session_date,
        count(*) AS n_sessions, count(*) - count(fim_atendimento) AS n_open, count(nota) AS n_rated,
        coalesce(sum(nota), 0)::DECIMAL(20, 2) AS rating_sum,
        coalesce(sum(total_de_mensagens), 0)::BIGINT AS n_messages
    FROM (FROM staging_merge_upsert UNION ALL BY NAME FROM chat_sessions)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_new), count(*) = 1 AS changed
FROM summaries
GROUP BY ALL
HAVING bool_or(is_new)
