-- uses: reply_verdicts, report_items
-- The records of all loaded sessions replies, each as a struct of the sessions table's columns.
SELECT payload_id, user_id, query_date, fetched_at, item_index,
    item ->> 'Protocolo' AS protocolo, item ->> 'Fila' AS fila,
    {
        tipo_de_atendimento: item ->> 'Tipo de Atendimento',
        canal: item ->> 'Canal',
        protocolo: protocolo,
        fila: fila,
        nome_fila: item ->> 'Nome Fila',
        filas: item ->> 'Filas',
        total_de_filas: (item ->> 'Total de Filas')::BIGINT,
        primeira_mensagem_do_cliente:
            strptime(item ->> 'Primeira mensagem do cliente', '%d/%m/%Y %H:%M:%S'),
        fim_atendimento: strptime(item ->> 'Fim Atendimento', '%d/%m/%Y %H:%M:%S'),
        tempo_atendimento: item ->> 'Tempo Atendimento',
        id_contato: item ->> 'ID Contato',
        origem: item ->> 'Origem',
        entrada: item ->> 'Entrada',
        primeiro_agente: item ->> 'Primeiro agente',
        nome_primeiro_agente: item ->> 'Nome primeiro agente',
        agentes: item ->> 'Agentes',
        total_agentes: (item ->> 'Total Agentes')::BIGINT,
        inicio_do_atendimento_humano:
            strptime(item ->> 'Início do atendimento humano', '%d/%m/%Y %H:%M:%S'),
        fim_do_atendimento_humano:
            strptime(item ->> 'Fim do atendimento humano', '%d/%m/%Y %H:%M:%S'),
        total_de_mensagens_do_cliente: (item ->> 'Total de mensagens do cliente')::BIGINT,
        total_de_mensagens_do_agente: (item ->> 'Total de mensagens do agente')::BIGINT,
        total_de_mensagens_do_bot: (item ->> 'Total de mensagens do bot')::BIGINT,
        total_de_mensagens: (item ->> 'Total de mensagens')::BIGINT,
        tempo_no_bot: item ->> 'Tempo no bot',
        tempo_fila: item ->> 'Tempo Fila',
        tempo_de_resposta_primeiro_agente: item ->> 'Tempo de resposta (primeiro agente)',
        tempo_atendimento_humano: item ->> 'Tempo atendimento humano',
        tabulacao: item ->> 'Tabulação',
        substatus: item ->> 'Substatus',
        nota: (item ->> 'Nota')::DECIMAL(10, 2)
    } AS record
FROM report_items JOIN reply_verdicts USING (payload_id, report_id)
WHERE report_id = 97 AND status = 'loaded'
