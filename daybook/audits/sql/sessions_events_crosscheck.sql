SELECT protocolo, fila,
       CASE WHEN n_sessions IS NULL THEN 'session_missing'
            WHEN n_pickups IS NULL THEN 'event_missing'
            ELSE 'session_stale' END AS finding,
       IF(n_pickups IS NULL, handled_at::DATE, asked_on) AS check_date,
       coalesce(n_sessions, 0) AS n_sessions, coalesce(n_handled, 0) AS n_handled,
       coalesce(n_pickups, 0) AS n_pickups
FROM (SELECT protocolo, fila, count(*) AS n_sessions,
             count(inicio_do_atendimento_humano) AS n_handled,
             min(inicio_do_atendimento_humano) AS handled_at
      FROM chat_sessions GROUP BY ALL) stays
FULL JOIN (SELECT protocolo, fila, count(*) AS n_pickups, min(data_consulta) AS asked_on
           FROM person_events WHERE lower(trim(evento, ' ')) = 'atendimento' GROUP BY ALL) pickups
USING (protocolo, fila)
WHERE protocolo IS NOT NULL AND fila IS NOT NULL
  AND (pickups.n_pickups IS NULL) <> (handled_at IS NULL)
