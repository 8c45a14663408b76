-- uses: typed_sessions
WITH sightings AS (
    FROM typed_sessions
    WHERE protocolo IS NOT NULL AND fila IS NOT NULL
    QUALIFY item_index = max(item_index) OVER (PARTITION BY protocolo, fila, payload_id)
),
openings AS (
    FROM sightings
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY protocolo, fila ORDER BY fetched_at, payload_id)
)
SELECT unnest(record), (row_number() OVER versions)::INT AS version_no, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY protocolo, fila ORDER BY fetched_at, payload_id)
