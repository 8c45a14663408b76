-- uses: typed_sessions
WITH records AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, fetched_at) AS run_start,
        protocolo IS NULL OR fila IS NULL AS null_key
    FROM typed_sessions
    QUALIFY null_key OR row_number() OVER (
        PARTITION BY protocolo, fila, run_start
        ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) = 1
),
compared AS (
    SELECT *, lag(record) OVER (PARTITION BY protocolo, fila ORDER BY run_start) AS stored
    FROM records
)
SELECT run_start,
    count(*) FILTER (NOT null_key AND stored IS NULL) AS n_inserted,
    count(*) FILTER (NOT null_key AND stored IS NOT NULL AND stored IS DISTINCT FROM record)
        AS n_updated,
    count(*) FILTER (NOT null_key AND stored IS NOT DISTINCT FROM record) AS n_unchanged,
    count(*) FILTER (null_key) AS n_null_key,
    (sum(n_inserted + n_null_key) OVER (ORDER BY run_start))::BIGINT AS table_rows
FROM compared
GROUP BY run_start
