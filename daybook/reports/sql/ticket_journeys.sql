-- uses: sessions_in_seconds
SELECT protocolo,
    list(fila ORDER BY primeira_mensagem_do_cliente NULLS LAST, fila NULLS LAST)[1] AS first_queue,
    list(fila ORDER BY primeira_mensagem_do_cliente NULLS LAST, fila NULLS LAST)[-1] AS last_queue,
    count(*) AS n_sessions, count(DISTINCT fila) AS n_queues,
    min(primeira_mensagem_do_cliente) AS started_at,
    if(bool_or(fim_atendimento IS NULL), NULL, max(fim_atendimento)) AS ended_at,
    sum(tempo_fila_s)::BIGINT AS wait_s, sum(total_de_mensagens)::BIGINT AS n_messages
FROM (SELECT DISTINCT * FROM sessions_in_seconds)
WHERE protocolo IS NOT NULL
GROUP BY protocolo
