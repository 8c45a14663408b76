-- uses: typed_events
SELECT * EXCLUDE (payload_id, event_index) FROM typed_events
EXCEPT
FROM person_events
