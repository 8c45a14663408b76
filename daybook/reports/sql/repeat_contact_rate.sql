WITH visits AS (
    SELECT id_contato, protocolo, min(primeira_mensagem_do_cliente) AS started
    FROM chat_sessions
    WHERE protocolo IS NOT NULL AND primeira_mensagem_do_cliente IS NOT NULL
        AND id_contato NOT IN ('', 'anonimo')
    GROUP BY ALL
),
judged AS (
    SELECT started::DATE AS visit_date, EXISTS (
        FROM visits later
        WHERE later.id_contato = v.id_contato AND later.started > v.started
            AND later.started <= v.started + INTERVAL 168 HOUR
    ) AS repeated
    FROM visits v
)
SELECT visit_date, count(*) AS n_visits, count(*) FILTER (repeated) AS n_repeated,
    n_repeated / n_visits AS repeat_rate
FROM judged
GROUP BY visit_date
