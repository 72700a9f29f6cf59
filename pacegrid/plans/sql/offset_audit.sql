WITH steps AS (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
                  AS step
    FROM topic_records
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       1 + count(*) FILTER (step > 0) AS records, count(*) FILTER (step = 0) AS redeliveries,
       coalesce(sum(step - 1) FILTER (step > 0), 0)::BIGINT AS missing
FROM steps GROUP BY ALL
