-- uses: typed_sessions, newest_verdicts
SELECT unnest(record)
FROM typed_sessions SEMI JOIN newest_verdicts USING (payload_id)
WHERE query_date BETWEEN '2024-01-23' AND '2024-01-30'
