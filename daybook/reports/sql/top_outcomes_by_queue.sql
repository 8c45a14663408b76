WITH counted AS (
    SELECT date_trunc('month', primeira_mensagem_do_cliente)::DATE AS month_start, fila,
        nfc_normalize(lower(trim(tabulacao, ' '))) AS outcome, count(*) AS n_sessions
    FROM chat_sessions
    WHERE month_start IS NOT NULL AND fila IS NOT NULL AND outcome <> ''
    GROUP BY ALL
)
SELECT month_start, fila,
    (row_number() OVER (queue_month ORDER BY n_sessions DESC, outcome))::INT AS place,
    outcome, n_sessions, n_sessions / sum(n_sessions) OVER queue_month AS outcome_share
FROM counted
WINDOW queue_month AS (PARTITION BY month_start, fila)
QUALIFY place <= 3
