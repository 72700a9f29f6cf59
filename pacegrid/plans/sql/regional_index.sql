-- uses: facility_density, facility_density_joined, interest_score, activity_scores
SELECT region, d.norm_ratio, norm_interest, norm_accesses, norm_steps, norm_squats, norm_pushups,
       (d.norm_ratio + norm_interest + norm_accesses + norm_steps + norm_squats + norm_pushups) / 6
           AS index_value,
       (j.norm_ratio + norm_interest + norm_accesses + norm_steps + norm_squats + norm_pushups) / 6
           AS index_joined,
       floor(greatest((SELECT max(epoch_s) FROM activity_docs),
                      (SELECT max(epoch_s) FROM access_docs)))::BIGINT AS as_of
FROM facility_density d JOIN facility_density_joined j USING (region)
JOIN interest_score USING (region) JOIN activity_scores USING (region)
WHERE d.norm_ratio IS NOT NULL
