-- uses: survey_score_ranking
SELECT territory, answer, measure_code, survey_year, amount
FROM survey_rows WHERE territory IN (SELECT territory FROM survey_score_ranking WHERE northern)
