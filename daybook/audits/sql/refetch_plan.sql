-- uses: reply_verdicts
WITH wanted AS (
    SELECT *, DATE '2023-12-28' + unnest(range(34))::INT AS query_date
    FROM (SELECT user_id, unnest([97, 1]) AS report_id FROM api_users)
),
days AS (
    SELECT user_id, report_id, query_date, count(payload_id) AS n_attempts,
        max(fetched_at) AS last_attempt_at,
        count(*) FILTER (status IN ('loaded', 'empty')) > 0 AS covered
    FROM wanted LEFT JOIN reply_verdicts USING (user_id, report_id, query_date)
    GROUP BY ALL
),
numbered AS (
    SELECT *, count_if(covered) OVER (PARTITION BY user_id, report_id ORDER BY query_date) AS gap
    FROM days
)
SELECT user_id, report_id, min(query_date) AS first_day, max(query_date) AS last_day,
    count(*) AS n_days, sum(n_attempts)::BIGINT AS n_attempts,
    max(last_attempt_at) AS last_attempt_at
FROM numbered
WHERE NOT covered
GROUP BY user_id, report_id, gap
