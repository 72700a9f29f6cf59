-- uses: document_versions, daily_interest_scores, facility_density
-- Every edition is replayed by itself, from the versions logged by then.
WITH editions AS (
    SELECT DISTINCT broker_time::DATE AS run_date, day, age
    FROM document_versions, (VALUES (0), (1)) ages(age) WHERE arrival > 0
), documents AS (
    SELECT run_date, age, day, topic, activity_type, first(region ORDER BY arrival) AS spelling,
           last(if(topic = 'facilities' OR list_count(quantities) > 0, total, NULL)
                ORDER BY arrival) AS amount
    FROM document_versions JOIN editions USING (day)
    WHERE arrival = 0 OR broker_time::DATE <= run_date - age
    GROUP BY run_date, age, day, topic, activity_type, document
), totals AS (
    SELECT run_date, age, day, coalesce(region, spelling) AS region,
           sum(amount) FILTER (topic = 'facilities') AS total_accesses,
           sum(amount) FILTER (activity_type = 'steps') AS total_steps,
           sum(amount) FILTER (activity_type = 'squats') AS total_squats,
           sum(amount) FILTER (activity_type = 'pushups') AS total_pushups
    FROM documents LEFT JOIN region_aliases ON alias_name = spelling
    WHERE spelling IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT run_date, age, day, region,
           coalesce((COLUMNS('total_(.*)') - min(COLUMNS('total_(.*)')) OVER w)
                    / nullif(max(COLUMNS('total_(.*)')) OVER w - min(COLUMNS('total_(.*)')) OVER w,
                             0), 0.5) AS 'norm_\1'
    FROM totals WHERE COLUMNS('total_') IS NOT NULL WINDOW w AS (PARTITION BY run_date, age, day)
), indexed AS (
    SELECT run_date, age, day, region,
           (norm_ratio + norm_interest + norm_accesses + norm_steps + norm_squats + norm_pushups)
               / 6 AS index_value
    FROM scores JOIN daily_interest_scores USING (day, region) JOIN facility_density USING (region)
    WHERE ratio IS NOT NULL
)
SELECT run_date, day, region, max(index_value) FILTER (age = 1) AS old_value,
       max(index_value) FILTER (age = 0) AS new_value
FROM indexed GROUP BY ALL
