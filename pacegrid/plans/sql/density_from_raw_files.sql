-- uses: delivered_shares, municipality_load as municipalities, places_load
WITH regions AS (
    SELECT region, count(*) AS municipalities, count(new_share) AS with_share,
           coalesce(sum(m.population), 0)::BIGINT AS population, sum(n)::BIGINT AS facilities,
           round_even(facilities / nullif(sum(m.population), 0) * 100000 * 100, 0) / 100 AS ratio
    FROM municipality_load m LEFT JOIN delivered_shares USING (istat)
    LEFT JOIN (SELECT istat, count(*) AS n FROM places_load GROUP BY istat) USING (istat)
    WHERE region IS NOT NULL GROUP BY region HAVING facilities > 0
)
SELECT regions.*, CASE WHEN low < high THEN (ratio - low) / (high - low)
                       WHEN ratio IS NOT NULL THEN 0.5 END AS norm_ratio
FROM regions, (SELECT min(ratio) AS low, max(ratio) AS high FROM regions)
