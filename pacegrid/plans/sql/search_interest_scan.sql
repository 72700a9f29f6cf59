SELECT search_date, coalesce(a.region, s.region) AS region, keyword,
       max(figure) AS interest, count(*) AS fetches
FROM (FROM search_interest UNPIVOT (figure FOR keyword IN (sport, palestra, nuoto))) s
LEFT JOIN region_aliases a ON a.alias_name = s.region
GROUP BY ALL
