-- uses: validated_records, document_versions
WITH versions AS (
    SELECT topic, partition_no, offset_no, total, lag(arrival) OVER w IS NULL AS is_first,
           lead(arrival) OVER w IS NULL AS is_last
    FROM document_versions WINDOW w AS (PARTITION BY document ORDER BY arrival)
)
SELECT topic, partition_no, max(offset_no) + 1 AS next_offset, count(reason) AS rejected,
       count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first) AS updated,
       count(*) FILTER (is_last) AS current_docs,
       coalesce(sum(total) FILTER (is_last), 0) AS current_total
FROM validated_records LEFT JOIN versions USING (topic, partition_no, offset_no) GROUP BY ALL
