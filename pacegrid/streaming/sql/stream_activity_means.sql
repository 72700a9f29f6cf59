-- uses: streamed_documents
SELECT day, coalesce(a.region, d.region) AS region, activity_type,
       sum(quantities)::BIGINT AS readings, sum(quantity_sum)::BIGINT AS total_quantity,
       sum(quantity_sum) / sum(quantities) AS mean_quantity
FROM streamed_documents d LEFT JOIN region_aliases a ON alias_name = d.region
WHERE d.region IS NOT NULL AND topic = 'activities' GROUP BY ALL HAVING readings > 0
