SELECT data_consulta,
    CASE WHEN data_hora IS NULL THEN 'no_time'
         WHEN data_hora::DATE < data_consulta THEN 'earlier' ELSE 'later' END AS kind,
    count(*) AS n_rows, count(DISTINCT e) AS n_distinct, count(DISTINCT user_id) AS n_users,
    max(abs(data_hora::DATE - data_consulta))::INT AS max_days_off
FROM person_events e
WHERE data_hora::DATE IS DISTINCT FROM data_consulta
GROUP BY ALL
