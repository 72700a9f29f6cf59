-- uses: document_versions
SELECT topic, partition_no, offset_no, first(doc_id) OVER w AS doc_id,
       row_number() OVER w::INT AS version_no, lag(total) OVER w AS old_total, total AS new_total,
       region IS DISTINCT FROM first(region) OVER w
           OR typology IS DISTINCT FROM first(typology) OVER w AS header_ignored
FROM document_versions WINDOW w AS (PARTITION BY document ORDER BY arrival)
QUALIFY version_no > 1
