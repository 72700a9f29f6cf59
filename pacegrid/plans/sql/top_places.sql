-- uses: places_with_region
SELECT p.region, p.typology,
       row_number() OVER (PARTITION BY p.region, p.typology
                          ORDER BY sum(accesses) DESC, place_id)::INT AS place_rank,
       place_id, place_name, sum(accesses) AS total_accesses
FROM places_with_region p JOIN access_docs USING (place_id)
WHERE p.region IS NOT NULL AND accesses IS NOT NULL
GROUP BY p.region, p.typology, place_id, place_name
QUALIFY place_rank <= 5
