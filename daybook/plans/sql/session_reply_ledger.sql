-- uses: reply_verdicts
SELECT payload_id, user_id, query_date, status, n_rows FROM reply_verdicts WHERE report_id = 97
