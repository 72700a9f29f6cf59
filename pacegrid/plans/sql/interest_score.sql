-- uses: daily_interest_scores
SELECT region, interest, norm_interest
FROM daily_interest_scores WHERE day = (SELECT max(search_date) FROM search_interest)
