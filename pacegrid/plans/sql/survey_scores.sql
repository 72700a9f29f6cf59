-- uses: survey_sums
SELECT territory, survey_year, tenths / 10 AS weighted_sum,
       round_even(tenths / 3, 0) / 1000 AS score
FROM survey_sums
