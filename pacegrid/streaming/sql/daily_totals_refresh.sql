-- uses: document_versions, merged_documents
WITH earlier AS (
    SELECT city_code, day, topic, coalesce(activity_type, 'accesses') AS feed,
           coalesce(sum(total), 0) AS old_total
    FROM document_versions WHERE arrival = 0 GROUP BY ALL
), later AS (
    SELECT city_code, day, topic, coalesce(activity_type, 'accesses') AS feed,
           coalesce(sum(total), 0) AS new_total
    FROM merged_documents
    WHERE topic = 'facilities' OR activity_type IN ('steps', 'squats', 'pushups') GROUP BY ALL
)
SELECT city_code, day, feed, if(old_total IS NULL, 'insert', 'update') AS change_kind, old_total,
       new_total
FROM later LEFT JOIN earlier USING (city_code, day, topic, feed)
WHERE old_total IS DISTINCT FROM new_total
