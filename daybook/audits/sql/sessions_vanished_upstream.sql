-- uses: typed_sessions, newest_loaded
SELECT protocolo, fila, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    count(DISTINCT payload_id) AS n_replies,
    (SELECT count(*) FROM chat_sessions c WHERE c.protocolo = r.protocolo AND c.fila = r.fila)
        AS n_stored
FROM typed_sessions r
WHERE protocolo IS NOT NULL AND fila IS NOT NULL
GROUP BY protocolo, fila
HAVING NOT bool_or(payload_id IN (SELECT payload_id FROM newest_loaded))
