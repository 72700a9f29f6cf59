-- uses: canonical_accesses
SELECT region, typology, isodow(day)::INT AS weekday, count(*) AS documents,
       sum(accesses) AS total_accesses, avg(accesses) AS mean_accesses,
       median(accesses) AS median_accesses
FROM canonical_accesses
WHERE region IS NOT NULL AND typology IS NOT NULL AND accesses IS NOT NULL
GROUP BY ALL
