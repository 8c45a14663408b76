-- uses: last_session_records
SELECT fila, count(*) AS n_sessions, count(*) - count(fim_atendimento) AS n_open,
    min(primeira_mensagem_do_cliente) FILTER (fim_atendimento IS NULL) AS oldest_open_at,
    count(nota) AS n_rated, coalesce(sum(nota), 0)::DECIMAL(20, 2) AS rating_sum
FROM (SELECT unnest(record) FROM last_session_records)
GROUP BY fila
