-- Whole numbers keep the ties exact: strength is in thousandths.
WITH people AS (
    SELECT istat, population * sporty_pop * 0.5 AS active, round(active)::BIGINT AS steps_cohort,
           abs(steps_cohort) * 78 AS strength
    FROM municipalities
)
SELECT istat, active::DOUBLE AS active, steps_cohort,
       sign(steps_cohort) * ((strength + 499 + strength // 1000 % 2) // 1000) AS strength_cohort
FROM people
