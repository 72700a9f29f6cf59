-- uses: canonical_accesses, canonical_readings
-- The totals of each day and, where overall is true, of all days together.
WITH figures AS (
    SELECT day, region, accesses FROM canonical_accesses
    UNION ALL BY NAME SELECT day, region, activity_type, quantity FROM canonical_readings
), totals AS (
    SELECT grouping(day) = 1 AS overall, day, region, sum(accesses) AS total_accesses,
           sum(quantity) FILTER (activity_type = 'steps')::BIGINT AS total_steps,
           sum(quantity) FILTER (activity_type = 'squats')::BIGINT AS total_squats,
           sum(quantity) FILTER (activity_type = 'pushups')::BIGINT AS total_pushups
    FROM figures WHERE region IS NOT NULL GROUP BY GROUPING SETS ((day, region), (region))
)
SELECT *,
       coalesce((COLUMNS('total_(.*)') - min(COLUMNS('total_(.*)')) OVER w)
                / nullif(max(COLUMNS('total_(.*)')) OVER w - min(COLUMNS('total_(.*)')) OVER w, 0),
                0.5) AS 'norm_\1'
FROM totals WHERE COLUMNS('total_') IS NOT NULL
WINDOW w AS (PARTITION BY overall, day)
