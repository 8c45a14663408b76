-- uses: reply_verdicts, item_values, declared_fields
WITH invalid AS (
    SELECT payload_id, report_id, user_id, query_date, list(DISTINCT field_name) AS names,
        count(DISTINCT item_index) AS n_records
    FROM reply_verdicts
    JOIN report_items USING (payload_id, report_id)
    LEFT JOIN item_values USING (payload_id, report_id, item_index)
    WHERE status = 'invalid'
    GROUP BY ALL
)
SELECT payload_id, user_id, query_date, n_records, field_name,
    list_min([name FOR name IN names IF lower(trim(name, ' ')) = lower(field_name)]) AS sent_as
FROM invalid JOIN declared_fields USING (report_id)
WHERE NOT list_contains(names, field_name)
