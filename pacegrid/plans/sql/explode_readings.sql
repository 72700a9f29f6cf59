SELECT doc_id, generate_subscripts(activity, 1)::INT AS reading_no,
       DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS day, city_code, region, activity_type,
       unnest(activity).device AS device, unnest(activity).quantity AS quantity
FROM activity_docs
