-- uses: search_interest_scan
SELECT keyword, region, interest,
       row_number() OVER (PARTITION BY keyword ORDER BY interest DESC, region)::INT AS interest_rank
FROM search_interest_scan WHERE search_date = (SELECT max(search_date) FROM search_interest)
