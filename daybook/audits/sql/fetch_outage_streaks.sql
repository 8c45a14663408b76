WITH marked AS (
    SELECT *, error IS NOT NULL OR coalesce(http_status >= 400, true) AS bad,
        count(*) FILTER (NOT bad) OVER requests AS streak,
        row_number() OVER requests AS place, lead(fetched_at) OVER requests AS next_at
    FROM report_payloads
    WINDOW requests AS (PARTITION BY user_id, report_id ORDER BY fetched_at, payload_id)
)
SELECT arg_min(payload_id, place) AS first_payload_id, user_id, report_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_requests,
    count(*) - count(http_status) AS n_no_reply, count(DISTINCT query_date) AS n_days,
    arg_max_null(next_at, place) AS recovered_at
FROM marked
WHERE bad
GROUP BY user_id, report_id, streak
HAVING count(*) >= 3
