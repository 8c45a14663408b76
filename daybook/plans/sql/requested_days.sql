-- uses: request_manifest, newest_verdicts
-- Every day that a load asks for, with what its newest reply came to.
SELECT job, user_id, report_id, query_date, coalesce(n_rows, 0) AS n_rows,
    coalesce(if(job = 'monthly', strict_status, status), 'missing') AS outcome
FROM request_manifest LEFT JOIN newest_verdicts USING (user_id, report_id, query_date)
WHERE as_of = '2024-01-30'
