-- uses: reply_verdicts, item_values
SELECT payload_id, report_id, pessoa, item_index, field_name, text AS raw_value
FROM item_values JOIN reply_verdicts USING (payload_id, report_id)
WHERE reason = 'off_form' AND off_form
