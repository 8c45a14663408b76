-- uses: parsed_replies
SELECT report_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start,
    count(*) AS n_requests, count(*) - count(http_status) AS n_no_reply,
    count(*) FILTER (http_status >= 400) AS n_http_error,
    count(*) FILTER (http_status < 400 AND document IS NULL) AS n_bad_json,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM parsed_replies
GROUP BY ALL
