-- uses: canonical_municipalities
SELECT place_id, place_name, typology, istat, municipality, province, region, population
FROM places JOIN canonical_municipalities USING (istat)
