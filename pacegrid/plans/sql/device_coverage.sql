-- uses: sporty_cohorts, union_device_feeds
SELECT istat, t.activity_type, count(DISTINCT device) AS devices,
       count(DISTINCT (device, log_date)) FILTER (log_date IS NOT NULL) AS device_days,
       if(t.activity_type = 'steps', steps_cohort, strength_cohort) AS cohort,
       devices / nullif(cohort, 0) AS coverage
FROM (SELECT *, unnest(['steps', 'squats', 'pushups']) AS activity_type FROM sporty_cohorts) t
LEFT JOIN union_device_feeds r ON city_code = istat AND r.activity_type = t.activity_type
GROUP BY istat, t.activity_type, cohort
