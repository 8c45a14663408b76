-- Every state event, with the time of the person's next one.
WITH cleaned AS (
    SELECT lower(trim(pessoa, ' ')) AS person, data_hora AS began,
        list_position(['login', 'pausa', 'retorno', 'logout'], lower(trim(evento, ' '))) AS step
    FROM person_events
    WHERE data_hora IS NOT NULL AND step > 0
)
SELECT *, ['available', 'paused', 'available', 'offline'][step] AS state,
    lead(began) OVER (PARTITION BY person ORDER BY began, step) AS ended
FROM cleaned
