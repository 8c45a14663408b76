-- uses: newest_loaded, item_values
SELECT user_id, query_date AS data_consulta, pessoa, item_index AS event_index, field_name,
    text AS field_value
FROM item_values JOIN newest_loaded USING (payload_id, report_id)
WHERE report_id = 1 AND form IS NULL AND text IS NOT NULL
    AND field_name NOT IN ('Pessoa', 'Data_Consulta')
