-- uses: validated_records, valid_messages
SELECT topic, date_trunc('hour', r.broker_time) AS hour_start,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS records, count(reason) AS rejected,
       count(*) FILTER (floor(epoch(r.broker_time) / 86400) > floor(epoch_s / 86400)) AS late,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM validated_records r LEFT JOIN valid_messages USING (topic, partition_no, offset_no)
GROUP BY ALL
