-- uses: reply_verdicts, parsed_replies, report_items
-- Every loaded event as the list of its values, in the order of its reply's columns.
WITH events AS (
    SELECT payload_id, v.user_id, v.query_date, pessoa, item_index, item,
        list_position(
            json_keys(coalesce(document -> '$.data[0]', document -> '$.data')), pessoa
        ) AS person_index
    FROM report_items
    JOIN reply_verdicts v USING (payload_id, report_id)
    JOIN parsed_replies USING (payload_id, report_id)
    WHERE report_id = 1 AND status = 'loaded'
),
layouts AS (
    SELECT payload_id, list_filter(seen, lambda name, n: list_position(seen, name) = n) AS names
    FROM (
        SELECT payload_id, flatten(list(
            json_keys(item) || ['Pessoa', 'Data_Consulta'] ORDER BY person_index, item_index
        )) AS seen
        FROM events GROUP BY payload_id
    )
),
placed AS (
    SELECT *, list_transform(
        names, lambda name: if(name = 'Pessoa', pessoa, item ->> ('$."' || name || '"'))
    ) AS cells, try_strptime(cells[1], '%d/%m/%Y %H:%M:%S') AS data_hora
    FROM events JOIN layouts USING (payload_id)
)
SELECT *, bool_or(
        len(names) <> 9 OR names[9] <> 'Data_Consulta'
        OR strftime(data_hora, '%d/%m/%Y %H:%M:%S') IS DISTINCT FROM cells[1]
        OR NOT regexp_full_match(coalesce(cells[6], '0'), '-?[0-9]{1,18}')
    ) OVER (PARTITION BY payload_id) AS rejected
FROM placed
