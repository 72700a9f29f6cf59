-- In tenths of a percentage point. Half of a small whole number is exact as a double, so the
-- statements that build on this can round ties with round_even.
SELECT territory, survey_year, coalesce(sum(amount * weight * 10), 0)::BIGINT AS tenths
FROM survey_rows JOIN (VALUES
    ('non praticano sport, né attività fisica', 0), ('solo qualche attività fisica', 1),
    ('in modo saltuario', 2), ('in modo continuativo', 3)) weights(answer, weight) USING (answer)
WHERE measure_code = 'HSC' AND survey_year IN (2020, 2021)
GROUP BY ALL
