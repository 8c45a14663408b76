-- uses: staging_merge_upsert
SELECT primeira_mensagem_do_cliente::DATE AS session_date,
    count(*) FILTER (action = 'insert') AS n_insert,
    count(*) FILTER (action = 'update') AS n_update,
    count(*) FILTER (action = 'conflict') AS n_conflict,
    count(*) FILTER (action = 'unchanged') AS n_unchanged,
    count(*) FILTER (action = 'retain') AS n_retain
FROM staging_merge_upsert
GROUP BY session_date
