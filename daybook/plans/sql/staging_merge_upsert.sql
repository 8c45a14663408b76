WITH judged AS (
    SELECT any_value(t.old) AS old, count(s.protocolo) AS n_matches,
        coalesce(list(s) FILTER (s.protocolo IS NOT NULL AND s IS DISTINCT FROM t.old), []) AS new
    FROM (SELECT row_number() OVER () AS id, c AS old, protocolo, fila FROM chat_sessions c) t
    LEFT JOIN session_staging s ON s.protocolo = t.protocolo AND s.fila = t.fila
    GROUP BY id
)
SELECT unnest(CASE WHEN len(new) = 1 THEN new[1] ELSE old END),
    CASE WHEN n_matches = 0 THEN 'retain' WHEN len(new) = 0 THEN 'unchanged'
         WHEN len(new) = 1 THEN 'update' ELSE 'conflict' END AS action
FROM judged
UNION ALL
SELECT *, 'insert' FROM session_staging ANTI JOIN chat_sessions USING (protocolo, fila)
