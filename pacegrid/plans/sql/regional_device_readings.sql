-- uses: union_device_feeds, canonical_municipalities
SELECT r.*, region
FROM union_device_feeds r JOIN canonical_municipalities ON istat = city_code
WHERE region IS NOT NULL
