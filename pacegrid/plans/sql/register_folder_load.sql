-- uses: municipality_load, province_load, delivered_shares, register_entries
SELECT m.istat, municipality, m.province, province_name, region, population, lat, lng,
       new_share AS sporty_pop, file_id
FROM municipality_load m
JOIN register_entries e ON e.kind = 'cities' AND e.is_current AND e.istat = m.istat
LEFT JOIN province_load p ON p.province = m.province
LEFT JOIN delivered_shares s ON s.istat = m.istat
