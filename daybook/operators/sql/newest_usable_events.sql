-- uses: reply_verdicts
SELECT *, query_date AS data_consulta
FROM reply_verdicts
WHERE report_id = 1 AND status IN ('loaded', 'empty')
QUALIFY row_number() OVER (
    PARTITION BY user_id, query_date ORDER BY fetched_at DESC, payload_id DESC) = 1
