-- uses: register_entries
SELECT file_id, f.kind, readable, count(code) AS data_records,
       count(record) - count(code) AS trailers, count(*) FILTER (is_current) AS current_records
FROM register_arrays f LEFT JOIN register_entries USING (file_id)
GROUP BY ALL
