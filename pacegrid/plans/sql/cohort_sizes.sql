-- uses: sporty_cohorts, municipality_profiles
SELECT c.*, floor(population * activity_score::DECIMAL(12, 4))::BIGINT AS score_steps_cohort,
       floor(population * activity_score::DECIMAL(12, 4) * 0.078)::BIGINT AS score_strength_cohort
FROM sporty_cohorts c LEFT JOIN municipality_profiles USING (istat)
