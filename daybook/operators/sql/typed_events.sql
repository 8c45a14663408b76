-- uses: reply_verdicts, report_items
-- The events of all loaded person-events replies, in the events table's columns.
SELECT payload_id, item_index AS event_index,
    strptime(item ->> '$."Data/Hora"', '%d/%m/%Y %H:%M:%S') AS data_hora,
    item ->> 'Evento' AS evento, item ->> 'Fila' AS fila, item ->> 'Protocolo' AS protocolo,
    item ->> 'Motivo' AS motivo, (item ->> 'Ramal')::BIGINT AS ramal,
    item ->> 'Observação' AS observacao, pessoa, query_date AS data_consulta, user_id
FROM report_items JOIN reply_verdicts USING (payload_id, report_id)
WHERE report_id = 1 AND status = 'loaded'
