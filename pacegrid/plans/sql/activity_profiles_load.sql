-- uses: survey_baseline
WITH regions AS (
    SELECT coalesce(region, territory) AS name, score, sd,
           round(score * 10000) AS s, round(sd * 10000) AS d
    FROM survey_baseline LEFT JOIN region_aliases ON alias_name = territory
    WHERE NOT regexp_matches(lower(territory),
        'trento|bolzano|0|area|mezzogiorno|nord|sud|isole|centro|italia')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY territory) = 1
)
SELECT name AS region, score AS activity_score, sd AS activity_stdev,
       round_even(s * 10592 / 10000, 0)::BIGINT AS daily_steps,
       round_even(d * 10592 / 10000, 0)::BIGINT AS steps_stdev,
       round_even(s * 42 / 10000, 0)::BIGINT AS daily_pushups,
       round_even(d * 42 / 10000, 0)::BIGINT + 1 AS pushups_stdev,
       round_even(s * 78 / 10000, 0)::BIGINT AS daily_squats,
       round_even(d * 78 / 10000, 0)::BIGINT + 1 AS squats_stdev,
       round_even(s * 6 / 700, 0) / 100 AS daily_gym,
       round_even((round_even(d * 6 / 7, 0) * 7 + 10000) / 700, 0) / 100 AS gym_std,
       daily_gym AS daily_swim, gym_std AS swim_std
FROM regions
