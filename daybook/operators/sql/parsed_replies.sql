-- Every landed reply with its JSON document, which is null unless the body is strict JSON.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM report_payloads
),
repeated_names AS (
    SELECT DISTINCT payload_id, true AS has_repeats
    FROM documents, json_tree(parsed) AS node
    GROUP BY payload_id, node.parent, node.key
    HAVING count(*) > 1
)
SELECT * EXCLUDE (parsed, has_repeats),
    CASE WHEN has_repeats IS NULL THEN parsed END AS document,
    coalesce(
        error IS NULL AND http_status < 400
        AND json_type(document) IN ('OBJECT', 'ARRAY', 'VARCHAR'), false
    ) AS readable
FROM documents LEFT JOIN repeated_names USING (payload_id)
