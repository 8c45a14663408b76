-- uses: reply_verdicts, item_values
WITH kinds AS (
    SELECT *, CASE json_type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
        ELSE 'number' END AS kind
    FROM item_values JOIN reply_verdicts USING (payload_id, report_id)
    WHERE status IN ('loaded', 'invalid')
)
SELECT report_id, field_name, form IS NOT NULL AS expected,
    count(DISTINCT payload_id) AS n_replies, count(*) AS n_items, count(*) - count(kind) AS n_null,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types
FROM kinds
GROUP BY ALL
