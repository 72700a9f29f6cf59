-- Each record once, with the reason why it is rejected, if any.
WITH parsed AS (
    SELECT topic, partition_no, offset_no, broker_time, payload, count(*) AS deliveries,
           if(json_valid(payload), payload, NULL)::JSON AS message
    FROM topic_records GROUP BY topic, partition_no, offset_no, broker_time, payload
), checked AS (
    SELECT *,
           json_type(message, 'timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND json_type(message, 'city_code') LIKE '%BIGINT'
           AND try_cast(message ->> 'city_code' AS BIGINT) IS NOT NULL
           AND CASE topic WHEN 'facilities' THEN
               json_type(message, 'id') LIKE '%BIGINT'
               AND try_cast(message ->> 'id' AS BIGINT) IS NOT NULL
               AND json_type(message, 'accesses') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           ELSE
               json_type(message, 'type') = 'VARCHAR' AND json_type(message, 'activity') = 'ARRAY'
               AND len(list_filter(json_extract(message, '$.activity[*]'), lambda r:
                   json_type(r) <> 'OBJECT'
                   OR json_type(r, 'device') NOT IN ('VARCHAR', 'NULL')
                   OR json_type(r, 'quantity') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                   OR try_cast(r ->> 'quantity' AS HUGEINT) > 9223372036854775807)) = 0
           END AS well_typed
    FROM parsed
)
SELECT *, CASE WHEN topic NOT IN ('activities', 'facilities') THEN 'unknown_topic'
               WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN well_typed IS NOT TRUE THEN 'bad_field' END AS reason
FROM checked
