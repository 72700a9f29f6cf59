SELECT d.* REPLACE (coalesce(a.region, d.region) AS region),
       DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS day
FROM access_docs d LEFT JOIN region_aliases a ON a.alias_name = d.region
