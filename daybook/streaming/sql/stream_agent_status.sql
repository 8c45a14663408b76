WITH cleaned AS (
    SELECT lower(trim(pessoa, ' ')) AS person, data_hora,
        list_position(['login', 'pausa', 'retorno', 'logout'], lower(trim(evento, ' '))) AS step
    FROM person_events
    WHERE step > 0 AND data_hora::DATE IN (data_consulta, data_consulta + 1)
)
SELECT person, ['available', 'paused', 'available', 'offline'][step] AS agent_state,
    data_hora AS last_event_at,
    max(data_hora) FILTER (step = 1) OVER (PARTITION BY person) AS last_login_at
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY person ORDER BY data_hora DESC, step DESC) = 1
