-- uses: explode_readings
SELECT r.* REPLACE (coalesce(a.region, r.region) AS region)
FROM explode_readings r LEFT JOIN region_aliases a ON a.alias_name = r.region
WHERE quantity IS NOT NULL
