-- uses: validated_records
-- arrival numbers the messages in the order in which they apply.
WITH decoded AS (
    SELECT topic, partition_no, offset_no, broker_time,
           row_number() OVER (ORDER BY broker_time, partition_no, offset_no) AS arrival,
           (message ->> 'timestamp')::DOUBLE AS epoch_s,
           (message ->> 'city_code')::BIGINT AS city_code,
           if(json_type(message, 'region') = 'VARCHAR', message ->> 'region', NULL) AS region,
           if(topic = 'activities', message, NULL) AS a,
           if(topic = 'facilities', message, NULL) AS f
    FROM validated_records WHERE reason IS NULL
)
SELECT * EXCLUDE (a, f), a ->> 'type' AS activity_type,
       from_json(a -> 'activity', '[{"device": "VARCHAR", "quantity": "BIGINT"}]') AS activity,
       (f ->> 'id')::BIGINT AS place_id,
       if(json_type(f, 'typology') = 'VARCHAR', f ->> 'typology', NULL) AS typology,
       (f ->> 'accesses')::DOUBLE AS accesses,
       concat_ws('_', city_code, activity_type, place_id, printf('%.1f', epoch_s), topic) AS doc_id
FROM decoded
