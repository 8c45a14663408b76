-- uses: requested_days
SELECT report_id, query_date,
    count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'missing') AS n_missing,
    sum(n_rows)::BIGINT AS n_rows
FROM requested_days
WHERE job <> 'monthly'
GROUP BY report_id, ROLLUP (query_date)
