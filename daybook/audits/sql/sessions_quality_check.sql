WITH judged AS (
    SELECT
        trim(coalesce(protocolo, ''), ' ') = '' OR trim(coalesce(fila, ''), ' ') = ''
            AS key_missing,
        count(protocolo || fila) OVER (PARTITION BY protocolo, fila) > 1 AS key_repeated,
        total_de_mensagens <> total_de_mensagens_do_cliente + total_de_mensagens_do_agente
            + total_de_mensagens_do_bot AS message_total,
        total_de_filas <> len([1 FOR item IN split(filas, ',') IF trim(item, ' ') <> ''])
            AS queue_count,
        total_agentes <> len([1 FOR item IN split(agentes, ',') IF trim(item, ' ') <> ''])
            AS agent_count,
        fim_atendimento < primeira_mensagem_do_cliente AS session_order,
        fim_do_atendimento_humano < inicio_do_atendimento_humano AS human_order,
        len([1 FOR text IN durations
            IF NOT regexp_full_match(text, '[0-9]{1,6}:[0-5][0-9]:[0-5][0-9]')]) > 0
            AS duration_form,
        nota < 1 OR nota > 5 AS rating_range
    FROM (SELECT *, list_value(*COLUMNS('^tempo_')) AS durations FROM chat_sessions)
)
SELECT rule_name, count(*) FILTER (broken) AS n_broken, count(*) AS n_rows
FROM judged UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(*)))
GROUP BY rule_name
