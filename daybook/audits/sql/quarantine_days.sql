-- uses: requested_days, newest_verdicts
SELECT user_id, query_date, payload_id, outcome AS status, reason, (
        SELECT count(*) FROM person_events e
        WHERE e.user_id = d.user_id AND data_consulta = d.query_date
            AND data_hora::DATE BETWEEN '2024-01-24' AND '2024-01-30'
    ) AS n_events_lost
FROM requested_days d LEFT JOIN newest_verdicts USING (user_id, report_id, query_date)
WHERE job = 'rolling' AND outcome IN ('failed', 'missing')
