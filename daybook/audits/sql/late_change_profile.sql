-- uses: typed_sessions, typed_events
WITH contents AS (
    SELECT payload_id, to_json(record) AS content FROM typed_sessions
    UNION ALL
    SELECT payload_id,
        json_array(pessoa, data_hora, evento, fila, protocolo, motivo, ramal, observacao)
    FROM typed_events
),
pairs AS (
    SELECT payload_id AS later, report_id, (fetched_at::DATE - query_date)::INT AS age_days, n_rows,
        lag(payload_id) OVER (
            PARTITION BY user_id, report_id, query_date ORDER BY fetched_at, payload_id) AS earlier
    FROM reply_verdicts
    WHERE status = 'loaded'
    QUALIFY earlier IS NOT NULL
),
new AS (SELECT later, content FROM pairs JOIN contents ON payload_id = later),
old AS (SELECT later, content FROM pairs JOIN contents ON payload_id = earlier),
added AS (SELECT later, count(*) AS n FROM (FROM new EXCEPT ALL FROM old) GROUP BY later),
removed AS (SELECT later, count(*) AS n FROM (FROM old EXCEPT ALL FROM new) GROUP BY later)
SELECT report_id, age_days, count(*) AS n_pairs,
    count(coalesce(added.n, removed.n)) AS n_changed_pairs,
    coalesce(sum(added.n), 0)::BIGINT AS n_added, coalesce(sum(removed.n), 0)::BIGINT AS n_removed,
    sum(n_rows)::BIGINT AS n_rows
FROM pairs LEFT JOIN added USING (later) LEFT JOIN removed USING (later)
GROUP BY ALL
