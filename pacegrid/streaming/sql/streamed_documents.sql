-- uses: valid_messages
-- The documents that the messages alone give.
SELECT * REPLACE (first(region) OVER w AS region, first(typology) OVER w AS typology),
       DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS day, count(*) OVER w AS messages,
       list_count(list_transform(activity, lambda r: r.quantity)) AS quantities,
       coalesce(list_sum(list_transform(activity, lambda r: r.quantity)), 0) AS quantity_sum
FROM valid_messages
WINDOW w AS (PARTITION BY topic, city_code, activity_type, place_id, epoch_s ORDER BY arrival)
QUALIFY lead(arrival) OVER w IS NULL
