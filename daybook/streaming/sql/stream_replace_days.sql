-- uses: typed_events, newest_usable_events
FROM person_events ANTI JOIN newest_usable_events USING (user_id, data_consulta)
UNION ALL
SELECT * EXCLUDE (payload_id, event_index)
FROM typed_events SEMI JOIN newest_usable_events USING (payload_id)
