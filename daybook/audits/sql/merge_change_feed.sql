WITH old AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM chat_sessions)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (protocolo, fila))))
),
new AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM session_staging)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (protocolo, fila))))
)
SELECT DISTINCT protocolo, fila, column_name, old_value, new_value
FROM old JOIN new USING (protocolo, fila, column_name)
WHERE old_value IS DISTINCT FROM new_value
