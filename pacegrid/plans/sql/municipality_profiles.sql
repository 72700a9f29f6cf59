-- uses: canonical_municipalities, activity_profiles_load
SELECT istat, region, population, activity_score, daily_steps, steps_stdev, daily_pushups,
       pushups_stdev, daily_squats, squats_stdev
FROM canonical_municipalities JOIN activity_profiles_load USING (region)
