-- uses: typed_events, newest_verdicts
WITH usable AS (
    SELECT payload_id, user_id, query_date AS data_consulta
    FROM newest_verdicts
    WHERE report_id = 1 AND status IN ('loaded', 'empty')
        AND query_date BETWEEN '2024-01-24' AND '2024-01-30'
)
SELECT *, 'kept' AS origin FROM person_events ANTI JOIN usable USING (user_id, data_consulta)
UNION ALL
SELECT * EXCLUDE (payload_id, event_index), 'loaded'
FROM typed_events SEMI JOIN usable USING (payload_id)
