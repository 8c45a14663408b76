-- uses: positional_events
SELECT array_to_string(names, ', ') AS "columns",
    names = ['Data/Hora', 'Evento', 'Fila', 'Protocolo', 'Motivo', 'Ramal', 'Observação', 'Pessoa',
             'Data_Consulta'] AS as_declared,
    count(DISTINCT payload_id) AS n_replies,
    count(DISTINCT payload_id) FILTER (rejected) AS n_rejected,
    min(query_date) AS first_day, max(query_date) AS last_day
FROM positional_events
GROUP BY names
