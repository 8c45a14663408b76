WITH marked AS (
    SELECT *, row_number() OVER fetches AS place,
        count(*) OVER (PARTITION BY user_id, report_id, query_date) AS n_fetches,
        (http_status, body, error) IS DISTINCT FROM lag((http_status, body, error)) OVER fetches
            AS starts
    FROM report_payloads
    WINDOW fetches AS (PARTITION BY user_id, report_id, query_date ORDER BY fetched_at, payload_id)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id, report_id, query_date ORDER BY place)
        AS stretch
    FROM marked
)
SELECT arg_min(payload_id, place) AS payload_id, user_id, report_id, query_date,
    min(fetched_at) AS fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS n_replies,
    max(strlen(body)) AS body_bytes, bool_or(place = n_fetches) AS is_current
FROM numbered
GROUP BY user_id, report_id, query_date, stretch
