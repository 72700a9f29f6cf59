-- uses: document_versions
SELECT * REPLACE (first(doc_id) OVER w AS doc_id, first(region) OVER w AS region,
                  first(typology) OVER w AS typology)
FROM document_versions WINDOW w AS (PARTITION BY document ORDER BY arrival)
QUALIFY lead(arrival) OVER w IS NULL
