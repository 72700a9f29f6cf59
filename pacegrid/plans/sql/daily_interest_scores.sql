-- uses: search_interest_scan
SELECT search_date AS day, region, interest,
       coalesce(round_even((interest - min(interest) OVER w)
                           / nullif(max(interest) OVER w - min(interest) OVER w, 0) * 100, 0) / 100,
                0.5) AS norm_interest
FROM search_interest_scan WHERE keyword = 'sport'
WINDOW w AS (PARTITION BY search_date)
