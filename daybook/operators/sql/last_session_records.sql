-- uses: typed_sessions
FROM typed_sessions
WHERE protocolo IS NOT NULL AND fila IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY protocolo, fila ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) = 1
