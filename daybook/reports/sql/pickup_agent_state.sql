-- uses: state_spans
WITH pickups AS (
    SELECT row_number() OVER () AS id, protocolo, fila, lower(trim(primeiro_agente, ' ')) AS agent,
        inicio_do_atendimento_humano AS picked_up_at
    FROM chat_sessions
    WHERE agent IS NOT NULL AND picked_up_at IS NOT NULL
)
SELECT protocolo, fila, agent, picked_up_at, coalesce(state, 'unknown') AS agent_state,
    began AS state_since
FROM pickups LEFT JOIN state_spans
    ON person = agent AND began BETWEEN picked_up_at - INTERVAL 16 HOUR AND picked_up_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY began DESC, step DESC) = 1
