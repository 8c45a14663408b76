-- uses: positional_events, newest_verdicts
SELECT data_hora, cells[2] AS evento, cells[3] AS fila, cells[4] AS protocolo, cells[5] AS motivo,
    try_cast(cells[6] AS BIGINT) AS ramal, cells[7] AS observacao, cells[8] AS pessoa,
    query_date AS data_consulta, user_id
FROM positional_events SEMI JOIN newest_verdicts USING (payload_id)
WHERE NOT rejected AND query_date BETWEEN '2024-01-24' AND '2024-01-30'
