-- uses: typed_events
FROM typed_events
