-- uses: last_session_records
SELECT unnest(coalesce(w.record, c))
FROM chat_sessions c
FULL JOIN last_session_records w ON w.protocolo = c.protocolo AND w.fila = c.fila
UNION ALL
SELECT unnest(record) FROM typed_sessions WHERE protocolo IS NULL OR fila IS NULL
