-- uses: sessions_in_seconds
SELECT protocolo, fila, tempo_atendimento_s AS total_s, tempo_no_bot_s AS bot_s,
    tempo_fila_s AS wait_s, tempo_de_resposta_primeiro_agente_s AS response_s,
    tempo_atendimento_humano_s AS handling_s,
    (list_count([tempo_atendimento, tempo_no_bot, tempo_fila, tempo_de_resposta_primeiro_agente,
                 tempo_atendimento_humano])
        - list_count([total_s, bot_s, wait_s, response_s, handling_s]))::INT AS n_unreadable
FROM sessions_in_seconds
