WITH RECURSIVE known AS (FROM chat_sessions WHERE id_contato NOT IN ('', 'anonimo')),
uses AS (
    FROM (SELECT DISTINCT origem, id_contato FROM known WHERE origem <> '')
    QUALIFY count(*) OVER (PARTITION BY origem) <= 20
),
reach(id_contato, other) AS (
    SELECT DISTINCT id_contato, id_contato FROM known
    UNION
    SELECT reach.id_contato, b.id_contato
    FROM reach JOIN uses a ON a.id_contato = other JOIN uses b ON b.origem = a.origem
)
SELECT id_contato, min(other) AS cluster_id, count(*) AS n_contacts, sum(n)::BIGINT AS n_sessions
FROM reach JOIN (SELECT id_contato AS other, count(*) AS n FROM known GROUP BY ALL) USING (other)
GROUP BY id_contato
