-- uses: valid_messages
SELECT city_code, epoch_s, first(m.activity_type ORDER BY arrival) AS activity_type,
       first(region ORDER BY arrival) AS region,
       last(m.activity_type ORDER BY arrival) AS payload_type,
       last(len(activity) ORDER BY arrival) AS readings,
       coalesce(last(list_sum(list_transform(activity, lambda r: r.quantity)) ORDER BY arrival),
                0)::BIGINT AS total_quantity,
       count(*) AS messages, first(m.activity_type ORDER BY arrival) <> payload_type AS mislabelled
FROM valid_messages m WHERE topic = 'activities' GROUP BY city_code, epoch_s
