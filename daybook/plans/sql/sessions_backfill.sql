-- uses: typed_sessions, newest_loaded
WITH winners AS (
    FROM typed_sessions SEMI JOIN newest_loaded USING (payload_id)
    WHERE query_date < '2024-01-23' AND protocolo IS NOT NULL AND fila IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY protocolo, fila ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) = 1
)
SELECT unnest(record), if(c.protocolo IS NULL, 'insert', 'update') AS action
FROM winners w LEFT JOIN chat_sessions c ON c.protocolo = w.protocolo AND c.fila = w.fila
WHERE record IS DISTINCT FROM c
