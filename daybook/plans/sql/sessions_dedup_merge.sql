SELECT DISTINCT ON (protocolo, fila) *
FROM (
    SELECT *, count(*) OVER (PARTITION BY protocolo, fila) AS n_candidates
    FROM (
        SELECT *, 'target' AS taken_from FROM chat_sessions
        UNION ALL
        SELECT *, 'staging' FROM session_staging
    )
    WHERE protocolo IS NOT NULL
)
ORDER BY taken_from, fim_atendimento DESC NULLS LAST, total_de_mensagens DESC NULLS LAST,
    COLUMNS(*) DESC NULLS LAST
