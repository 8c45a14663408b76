-- uses: parsed_replies
-- Every item that can be found in a readable reply, whether or not the reply loads.
WITH contents AS (
    SELECT payload_id, report_id,
        CASE WHEN report_id = 1 AND json_type(document, '$.data') = 'OBJECT'
             THEN document -> '$.data' ELSE document -> '$.data[0]' END AS content
    FROM parsed_replies
    WHERE readable
),
lists AS (
    SELECT payload_id, report_id, member.key AS name, cell.key::INT AS item_index, cell.value
    FROM contents, json_each(content) AS member, json_each(member.value) AS cell
    WHERE json_type(content) = 'OBJECT' AND member.type = 'ARRAY'
)
SELECT payload_id, report_id, NULL::VARCHAR AS pessoa, record.key::INT AS item_index,
    record.value AS item
FROM contents, json_each(content) AS record
WHERE report_id = 97 AND json_type(content) = 'ARRAY'
UNION ALL
SELECT payload_id, report_id, NULL, item_index, json_group_object(name, value)
FROM lists
WHERE report_id = 97
GROUP BY payload_id, report_id, item_index
UNION ALL
SELECT payload_id, report_id, name, item_index, value FROM lists WHERE report_id = 1
