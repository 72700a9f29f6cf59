-- uses: allocate_demand
SELECT place_id, DATE '2022-08-01' + n::INT AS day, 1659312000 + n * 86400 AS epoch_s, istat,
       region, typology, expected_accesses
FROM allocate_demand JOIN municipalities USING (istat), range(32) days(n)
