-- uses: requested_days
SELECT job, user_id, count(*) AS n_failed_days,
    string_agg(strftime(query_date, '%d/%m/%Y'), ', ' ORDER BY query_date) AS failed_days
FROM requested_days
WHERE report_id = 1 AND outcome IN ('failed', 'missing')
GROUP BY job, user_id
