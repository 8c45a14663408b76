WITH stays AS (
    SELECT fila, primeira_mensagem_do_cliente AS opened, fim_atendimento AS closed
    FROM chat_sessions
    WHERE fila IS NOT NULL AND closed > opened
),
moments AS (
    SELECT fila, opened AS moment FROM stays
    UNION
    SELECT fila, unnest(generate_series(opened::DATE, closed::DATE, INTERVAL 1 DAY)) FROM stays
)
SELECT m.fila, moment::DATE AS open_date, count(*) AS peak_open, moment AS peak_at
FROM moments m JOIN stays s ON s.fila = m.fila AND opened <= moment AND moment < closed
GROUP BY m.fila, moment
QUALIFY row_number() OVER (PARTITION BY m.fila, open_date ORDER BY peak_open DESC, moment) = 1
