-- uses: survey_sums
WITH thousandths AS (
    SELECT territory, max(round_even(tenths / 3, 0)) FILTER (survey_year = 2020) AS earlier,
           max(round_even(tenths / 3, 0)) FILTER (survey_year = 2021) AS later,
           (earlier + later) / 2 AS mean, ceil(abs(earlier - later) / 2) AS deviation
    FROM survey_sums GROUP BY territory HAVING later IS NOT NULL
), typical AS (
    SELECT ceil(round(avg(nullif(deviation, 0) / nullif(mean, 0)) * 1e9) / 1e7) AS hundredths
    FROM thousandths
)
SELECT territory, earlier / 1000 AS score_2020, later / 1000 AS score_2021, mean / 1000 AS score,
       if(deviation = 0, round_even(hundredths * mean / 100, 0), deviation) / 1000 AS sd,
       hundredths / 100 AS spread, coalesce(deviation = 0, false) AS imputed
FROM thousandths, typical
