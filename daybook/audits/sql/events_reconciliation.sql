-- uses: typed_events, newest_usable_events
WITH sent AS (
    SELECT * EXCLUDE (payload_id, event_index)
    FROM typed_events SEMI JOIN newest_usable_events USING (payload_id)
),
sides AS (
    SELECT user_id, data_consulta, 'source' AS side FROM sent
    UNION ALL SELECT user_id, data_consulta, 'stored' FROM person_events
    UNION ALL
    SELECT user_id, data_consulta, 'missing' FROM (FROM sent EXCEPT ALL FROM person_events)
    UNION ALL
    SELECT user_id, data_consulta, 'surplus' FROM (FROM person_events EXCEPT ALL FROM sent)
)
SELECT user_id, query_date,
    count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'stored') AS n_stored,
    count(*) FILTER (side = 'missing') AS n_missing, count(*) FILTER (side = 'surplus') AS n_surplus
FROM newest_usable_events LEFT JOIN sides USING (user_id, data_consulta)
GROUP BY ALL
