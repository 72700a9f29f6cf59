-- uses: province_load
SELECT istat, province, concat_ws(', ', municipality, province, region, 'Italy') AS address
FROM municipalities JOIN province_load USING (province)
