-- uses: canonical_municipalities, places_with_region
WITH residents AS (
    SELECT region, coalesce(sum(population), 0)::BIGINT AS population
    FROM canonical_municipalities GROUP BY region
), rates AS (
    SELECT region, r.population, count(*) AS facilities,
           round_even(facilities / nullif(r.population, 0) * 100000 * 100, 0) / 100 AS ratio,
           round_even(facilities / nullif(r.population, 0) * 100000, 0)::BIGINT AS whole_ratio
    FROM places_with_region JOIN residents r USING (region) GROUP BY region, r.population
)
SELECT rates.*, CASE WHEN low < high THEN (ratio - low) / (high - low)
                     WHEN ratio IS NOT NULL THEN 0.5 END AS norm_ratio
FROM rates, (SELECT min(ratio) AS low, max(ratio) AS high FROM rates)
