-- uses: typed_sessions
SELECT payload_id, user_id, query_date, fetched_at, item_index, unnest(record) FROM typed_sessions
