-- The fields of both reports as the service spells them, in table order, with their forms.
FROM (VALUES
    (97, 'Tipo de Atendimento', 'text'),
    (97, 'Canal', 'text'),
    (97, 'Protocolo', 'text'),
    (97, 'Fila', 'text'),
    (97, 'Nome Fila', 'text'),
    (97, 'Filas', 'text'),
    (97, 'Total de Filas', 'count'),
    (97, 'Primeira mensagem do cliente', 'time'),
    (97, 'Fim Atendimento', 'time'),
    (97, 'Tempo Atendimento', 'text'),
    (97, 'ID Contato', 'text'),
    (97, 'Origem', 'text'),
    (97, 'Entrada', 'text'),
    (97, 'Primeiro agente', 'text'),
    (97, 'Nome primeiro agente', 'text'),
    (97, 'Agentes', 'text'),
    (97, 'Total Agentes', 'count'),
    (97, 'Início do atendimento humano', 'time'),
    (97, 'Fim do atendimento humano', 'time'),
    (97, 'Total de mensagens do cliente', 'count'),
    (97, 'Total de mensagens do agente', 'count'),
    (97, 'Total de mensagens do bot', 'count'),
    (97, 'Total de mensagens', 'count'),
    (97, 'Tempo no bot', 'text'),
    (97, 'Tempo Fila', 'text'),
    (97, 'Tempo de resposta (primeiro agente)', 'text'),
    (97, 'Tempo atendimento humano', 'text'),
    (97, 'Tabulação', 'text'),
    (97, 'Substatus', 'text'),
    (97, 'Nota', 'rating'),
    (1, 'Data/Hora', 'time'),
    (1, 'Evento', 'text'),
    (1, 'Fila', 'text'),
    (1, 'Protocolo', 'text'),
    (1, 'Motivo', 'text'),
    (1, 'Ramal', 'count'),
    (1, 'Observação', 'text')
) AS fields(report_id, field_name, form)
