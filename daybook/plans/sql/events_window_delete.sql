SELECT data_hora::DATE AS event_date, count(*) AS rows_before,
    if(event_date BETWEEN '2024-01-24' AND '2024-01-30', rows_before, 0) AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM person_events
GROUP BY event_date
