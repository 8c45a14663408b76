-- uses: reply_verdicts
FROM reply_verdicts
WHERE status = 'loaded'
QUALIFY row_number() OVER (
    PARTITION BY user_id, report_id, query_date ORDER BY fetched_at DESC, payload_id DESC) = 1
