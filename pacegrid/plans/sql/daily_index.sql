-- uses: feed_scores, daily_interest_scores, facility_density
SELECT day, region, ratio, interest, total_accesses, total_steps, total_squats, total_pushups,
       (norm_ratio + norm_interest + norm_accesses + norm_steps + norm_squats + norm_pushups) / 6
           AS index_value
FROM feed_scores JOIN daily_interest_scores USING (day, region) JOIN facility_density USING (region)
WHERE ratio IS NOT NULL
