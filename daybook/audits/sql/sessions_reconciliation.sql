-- uses: typed_sessions, newest_loaded
WITH judged AS (
    SELECT user_id, query_date, CASE
        WHEN protocolo IS NULL OR fila IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM chat_sessions c WHERE c.protocolo = r.protocolo AND c.fila = r.fila)
            THEN 'missing'
        WHEN to_json(record) IN (SELECT to_json(c) FROM chat_sessions c) THEN 'equal'
        ELSE 'stale' END AS verdict
    FROM typed_sessions r SEMI JOIN newest_loaded USING (payload_id)
)
SELECT user_id, query_date, count(*) AS n_records,
    count(*) FILTER (verdict = 'null_key') AS n_null_key,
    count(*) FILTER (verdict = 'missing') AS n_missing,
    count(*) FILTER (verdict = 'equal') AS n_equal,
    count(*) FILTER (verdict = 'stale') AS n_stale
FROM judged
GROUP BY ALL
