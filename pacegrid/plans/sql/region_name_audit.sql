-- uses: canonical_municipalities
WITH spellings(source_table, spelling) AS (
    SELECT 'activity_docs', region FROM activity_docs
    UNION ALL SELECT 'access_docs', region FROM access_docs
    UNION ALL SELECT 'municipalities', region FROM municipalities
    UNION ALL SELECT 'search_interest', region FROM search_interest
    UNION ALL SELECT 'boundaries', reg_name FROM boundaries
), counted AS (
    SELECT source_table, spelling, coalesce(region, spelling) AS region, count(*) AS row_count,
           alias_name IS NOT NULL AS aliased
    FROM spellings LEFT JOIN region_aliases ON alias_name = spelling
    WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (FROM canonical_municipalities m WHERE m.region = c.region) AS registered
FROM counted c
