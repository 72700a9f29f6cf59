-- uses: allocate_demand, canonical_accesses
SELECT p.place_id, expected_accesses, count(DISTINCT day) AS days_reported,
       sum(accesses) / days_reported AS mean_accesses,
       mean_accesses / nullif(expected_accesses, 0) AS load_factor
FROM allocate_demand p
LEFT JOIN canonical_accesses d ON d.place_id = p.place_id AND accesses IS NOT NULL
GROUP BY p.place_id, expected_accesses
