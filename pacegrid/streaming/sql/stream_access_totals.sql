-- uses: streamed_documents
SELECT day, coalesce(a.region, d.region) AS region, typology, count(*) AS documents,
       sum(accesses) AS total_accesses
FROM streamed_documents d LEFT JOIN region_aliases a ON alias_name = d.region
WHERE d.region IS NOT NULL AND typology IS NOT NULL GROUP BY ALL
