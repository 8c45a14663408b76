WITH paths AS (
    SELECT protocolo,
        [trim(item, ' ') FOR item IN split(filas, ',') IF trim(item, ' ') <> ''] AS path
    FROM chat_sessions
    WHERE protocolo IS NOT NULL AND filas IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY protocolo ORDER BY len(path) DESC, array_to_string(path, ',')) = 1
)
SELECT path[n] AS from_queue, path[n + 1] AS to_queue, count(*) AS n_transfers,
    count(DISTINCT protocolo) AS n_tickets,
    n_transfers / sum(n_transfers) OVER (PARTITION BY from_queue) AS transfer_share
FROM paths, range(1, len(path)) AS places(n)
WHERE from_queue <> to_queue
GROUP BY from_queue, to_queue
