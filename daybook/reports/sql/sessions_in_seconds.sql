-- The sessions table with each duration also in seconds, as <column>_s, and with valid ratings.
SELECT *, CASE WHEN nota BETWEEN 1 AND 5 THEN nota END AS rating,
    CASE WHEN regexp_full_match(COLUMNS('^tempo_.*'), '[0-9]{1,6}:[0-5][0-9]:[0-5][0-9]')
         THEN epoch(COLUMNS('^tempo_.*')::INTERVAL)::BIGINT END AS "\0_s"
FROM chat_sessions
