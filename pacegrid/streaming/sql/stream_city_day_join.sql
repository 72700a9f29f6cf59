-- uses: streamed_documents
WITH steps AS (
    SELECT city_code, day, sum(quantities)::BIGINT AS step_readings,
           sum(quantity_sum)::BIGINT AS total_steps
    FROM streamed_documents WHERE activity_type = 'steps' GROUP BY ALL
), visits AS (
    SELECT city_code, day, count(DISTINCT place_id) AS reporting_places,
           sum(accesses) AS total_accesses
    FROM streamed_documents WHERE topic = 'facilities' GROUP BY ALL
)
SELECT *, step_readings IS NOT NULL AND reporting_places IS NOT NULL AS complete
FROM steps FULL JOIN visits USING (city_code, day)
