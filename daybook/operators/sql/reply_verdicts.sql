-- uses: parsed_replies, report_items, item_values
-- Every reply of both reports with its status, strict status and number of rows loaded.
WITH items AS (
    SELECT payload_id, count(*) AS n_items,
        bool_or(json_type(item) IS DISTINCT FROM 'OBJECT') AS has_odd_item
    FROM report_items GROUP BY payload_id
),
fields AS (
    SELECT payload_id, bool_or(off_form) AS has_off_form,
        count(DISTINCT field_name) FILTER (form IS NOT NULL) AS n_declared
    FROM item_values GROUP BY payload_id
),
contents AS (
    SELECT *, document -> '$.data' AS data, json_type(data) AS data_type,
        CASE WHEN data_type = 'OBJECT' THEN data ELSE data -> '$[0]' END AS content,
        coalesce(json_type(content), 'NULL') AS content_type
    FROM parsed_replies
    WHERE report_id IN (1, 97)
),
members AS (
    SELECT payload_id, bool_or(member.type <> 'ARRAY') AS has_odd_member,
        count(DISTINCT json_array_length(member.value)) > 1 AS is_ragged
    FROM contents, json_each(content) AS member
    WHERE content_type = 'OBJECT'
    GROUP BY payload_id
)
SELECT payload_id, user_id, report_id, query_date, fetched_at,
    CASE WHEN error IS NOT NULL OR coalesce(http_status >= 400, true) THEN 'request_failed'
        WHEN document IS NULL THEN 'not_json'
        WHEN NOT readable THEN 'bare_scalar'
        WHEN data IS NULL THEN 'no_data'
        WHEN report_id = 97 AND data::VARCHAR IN ('null', '[]', '{}', '""', '0', '0.0', 'false')
            THEN 'no_data'
        WHEN report_id = 97
            AND (data_type <> 'ARRAY' OR content_type NOT IN ('ARRAY', 'OBJECT', 'NULL'))
            THEN 'wrong_shape'
        WHEN report_id = 1 AND data_type <> 'OBJECT' AND json_array_length(data) = 0 THEN 'no_data'
        WHEN report_id = 1 AND content_type <> 'OBJECT' THEN 'not_an_object'
        WHEN has_odd_item OR has_odd_member OR (report_id = 97 AND is_ragged) THEN 'wrong_shape'
        WHEN n_items IS NULL THEN 'no_items'
        WHEN report_id = 97 AND coalesce(n_declared, 0) < 30 THEN 'missing_field'
        WHEN has_off_form THEN 'off_form'
    END AS reason,
    CASE WHEN reason IS NULL THEN 'loaded'
        WHEN reason IN ('no_data', 'not_an_object', 'no_items') THEN 'empty'
        WHEN reason = 'missing_field' THEN 'invalid'
        ELSE 'failed'
    END AS status,
    if(reason = 'not_an_object', 'failed', status) AS strict_status,
    if(status = 'loaded', n_items, 0) AS n_rows
FROM contents
LEFT JOIN items USING (payload_id)
LEFT JOIN fields USING (payload_id)
LEFT JOIN members USING (payload_id)
