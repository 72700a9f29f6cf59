-- uses: valid_messages
-- The stored documents and the messages of both topics together.
SELECT *, (topic, city_code, activity_type, place_id, epoch_s) AS document,
       DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS day,
       list_transform(coalesce(activity, []), lambda r: r.quantity) AS quantities,
       coalesce(list_sum(quantities), 0)::BIGINT AS total_quantity,
       if(topic = 'facilities', accesses, total_quantity) AS total
FROM (
    FROM valid_messages
    UNION ALL BY NAME SELECT *, 'activities' AS topic, 0 AS arrival FROM activity_docs
    UNION ALL BY NAME SELECT *, 'facilities' AS topic, 0 AS arrival FROM access_docs
)
