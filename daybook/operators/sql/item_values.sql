-- uses: report_items, declared_fields
-- Every field of every item: its text, its form if it is declared, and whether it is off that form.
WITH fields AS (
    SELECT payload_id, report_id, pessoa, item_index, field.key AS field_name,
        field.type AS json_type, field.value ->> '$' AS text
    FROM report_items, json_each(item) AS field
    WHERE json_type(item) = 'OBJECT'
)
SELECT *, text IS NOT NULL AND NOT CASE form
        WHEN 'time' THEN
            strftime(try_strptime(text, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S')
            IS NOT DISTINCT FROM text
        WHEN 'count' THEN regexp_full_match(text, '-?[0-9]{1,18}')
        WHEN 'rating' THEN regexp_full_match(text, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
        ELSE true
    END AS off_form
FROM fields LEFT JOIN declared_fields USING (report_id, field_name)
