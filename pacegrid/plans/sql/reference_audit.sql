-- uses: canonical_municipalities
WITH documents AS (
    SELECT 'activity_docs' AS source_table, doc_id, city_code, region FROM activity_docs
    UNION ALL BY NAME
    SELECT 'access_docs' AS source_table, doc_id, city_code, region, place_id, typology
    FROM access_docs
), checked AS (
    SELECT source_table, doc_id, unnest([
               CASE WHEN m.istat IS NULL THEN 'unknown_city' END,
               CASE WHEN d.region IS NULL THEN 'missing_region' END,
               CASE WHEN coalesce(a.region, d.region) <> m.region THEN 'other_region' END,
               CASE WHEN d.place_id IS NOT NULL AND p.place_id IS NULL THEN 'unknown_place' END,
               CASE WHEN p.istat <> city_code THEN 'other_city' END,
               CASE WHEN p.typology <> d.typology THEN 'other_typology' END]) AS problem, city_code
    FROM documents d LEFT JOIN region_aliases a ON alias_name = d.region
    LEFT JOIN canonical_municipalities m ON m.istat = city_code
    LEFT JOIN places p ON p.place_id = d.place_id
)
SELECT * FROM checked WHERE problem IS NOT NULL
