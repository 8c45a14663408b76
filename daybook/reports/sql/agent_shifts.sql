-- uses: state_spans
WITH marks AS (
    SELECT *, coalesce(
        lag(step) OVER history = 4 OR began > lag(began) OVER history + INTERVAL 16 HOUR, true
    ) AS starts
    FROM (SELECT DISTINCT person, began, step FROM state_spans WHERE step IN (1, 4))
    WINDOW history AS (PARTITION BY person ORDER BY began, step)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY person ORDER BY began, step) AS shift FROM marks
)
SELECT person, min(began) FILTER (step = 1) AS started_at, max(began) FILTER (step = 4) AS ended_at,
    count(*) FILTER (step = 1) AS n_logins, epoch(ended_at - started_at) AS shift_s
FROM numbered
GROUP BY person, shift
HAVING n_logins > 0
