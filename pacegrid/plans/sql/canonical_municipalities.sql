SELECT m.* REPLACE (coalesce(a.region, m.region) AS region)
FROM municipalities m LEFT JOIN region_aliases a ON a.alias_name = m.region
