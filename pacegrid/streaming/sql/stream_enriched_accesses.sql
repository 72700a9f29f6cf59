-- uses: valid_messages, places_with_region, allocate_demand
SELECT partition_no, offset_no, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS day, place_id,
       accesses, p.place_name, p.typology, r.region, expected_accesses
FROM valid_messages LEFT JOIN places p USING (place_id)
LEFT JOIN places_with_region r USING (place_id) LEFT JOIN allocate_demand USING (place_id)
WHERE topic = 'facilities'
