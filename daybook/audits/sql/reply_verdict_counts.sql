-- uses: reply_verdicts
SELECT report_id, fetched_at::DATE AS fetch_date, status, reason, count(*) AS n_replies,
    count(DISTINCT user_id) AS n_users, sum(n_rows)::BIGINT AS n_rows
FROM reply_verdicts
GROUP BY ALL
