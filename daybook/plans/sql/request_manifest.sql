WITH dates AS (
    SELECT unnest(['2024-01-03', '2024-01-30', '2024-02-03']::DATE[]) AS as_of, user_id
    FROM api_users
),
windows AS (
    SELECT *, 'sessions' AS job, 97 AS report_id, as_of - 7 AS first_day, as_of AS last_day
    FROM dates
    UNION ALL SELECT *, 'rolling', 1, as_of - 6, as_of FROM dates
    UNION ALL SELECT *, 'monthly', 1, date_trunc('month', as_of), last_day(as_of) FROM dates
),
days AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS query_date
    FROM windows
)
SELECT as_of, job, user_id, query_date, report_id, 'report_json' AS action,
    strftime(query_date, '%d/%m/%Y') AS start_date, start_date AS end_date
FROM days
