-- uses: survey_sums
SELECT territory, round_even(tenths / 30, 0) / 100 AS score,
       row_number() OVER (ORDER BY score DESC, territory) AS score_rank,
       regexp_matches(lower(territory),
           'lombardia|emilia|trento|bolzano|friuli|liguria|aosta|piemonte|veneto') AS northern
FROM survey_sums WHERE survey_year = 2021
