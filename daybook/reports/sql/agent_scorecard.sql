-- uses: sessions_in_seconds
SELECT lower(trim(primeiro_agente, ' ')) AS agent,
    date_trunc('month', inicio_do_atendimento_humano)::DATE AS month_start, count(*) AS n_sessions,
    count(*) FILTER (total_agentes > 1) AS n_handed_on,
    median(tempo_de_resposta_primeiro_agente_s) AS median_response_s,
    avg(tempo_atendimento_humano_s) AS mean_handling_s, avg(rating) AS mean_rating,
    rank() OVER (PARTITION BY month_start ORDER BY n_sessions DESC) AS volume_rank
FROM sessions_in_seconds
WHERE agent IS NOT NULL AND month_start IS NOT NULL
GROUP BY agent, month_start
