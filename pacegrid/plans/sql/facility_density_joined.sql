-- uses: places_with_region
WITH rates AS (
    SELECT region, coalesce(sum(p.population), 0)::BIGINT AS population, count(*) AS facilities,
           round_even(count(*) / nullif(sum(p.population), 0) * 100000 * 100, 0) / 100 AS ratio
    FROM places_with_region p WHERE region IS NOT NULL GROUP BY region
)
SELECT rates.*, CASE WHEN low < high THEN (ratio - low) / (high - low)
                     WHEN ratio IS NOT NULL THEN 0.5 END AS norm_ratio
FROM rates, (SELECT min(ratio) AS low, max(ratio) AS high FROM rates)
