WITH repeated AS (
    SELECT protocolo, fila, count(*) AS n_staged, count(DISTINCT s) AS n_versions
    FROM session_staging s
    WHERE protocolo IS NOT NULL AND fila IS NOT NULL
    GROUP BY ALL
    HAVING n_staged > 1
),
targets AS (
    SELECT id, protocolo, fila, count(*) FILTER (s IS DISTINCT FROM old) AS n_differing
    FROM (SELECT row_number() OVER () AS id, c AS old, protocolo, fila FROM chat_sessions c)
    JOIN session_staging s USING (protocolo, fila)
    GROUP BY ALL
)
SELECT protocolo, fila, n_staged, n_versions, count(id) AS n_target,
    count(*) FILTER (n_differing > 1) AS n_conflicts,
    CASE WHEN n_conflicts > 0 THEN 'abort' WHEN n_target = 0 THEN 'duplicate_insert'
         ELSE 'harmless' END AS verdict
FROM repeated LEFT JOIN targets USING (protocolo, fila)
GROUP BY protocolo, fila, n_staged, n_versions
