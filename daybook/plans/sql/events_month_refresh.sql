-- uses: typed_events, newest_verdicts
SELECT *, 'kept' AS origin
FROM person_events
WHERE data_hora IS NULL OR data_hora::DATE NOT BETWEEN '2024-01-01' AND '2024-01-31'
UNION ALL
SELECT * EXCLUDE (payload_id, event_index), 'loaded'
FROM typed_events SEMI JOIN newest_verdicts USING (payload_id)
WHERE data_consulta BETWEEN '2024-01-01' AND '2024-01-31'
