WITH both_tables AS (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT false AS is_staged, c AS record FROM chat_sessions c
        UNION ALL
        SELECT true, s FROM session_staging s
    )
),
folded AS (
    SELECT *, [lower(rtrim(cell, ' ')) FOR cell IN (to_json(record) ->> '$.*')] AS cells,
        cells[3] AS ticket, cells[4] AS queue
    FROM both_tables
),
stored AS (FROM folded WHERE NOT is_staged),
staged AS (FROM folded WHERE is_staged),
differing AS (
    SELECT any_value(t.record) AS old, any_value(s.record) AS new, count(*) AS n
    FROM stored t JOIN staged s USING (ticket, queue)
    WHERE s.cells IS DISTINCT FROM t.cells
    GROUP BY t.id
)
SELECT unnest(old), 'conflict' AS action FROM differing WHERE n > 1
UNION ALL
SELECT unnest(struct_update(new, protocolo := old.protocolo, fila := old.fila)), 'update'
FROM differing
WHERE n = 1
UNION ALL
SELECT unnest(record), 'insert' FROM staged ANTI JOIN stored USING (ticket, queue)
