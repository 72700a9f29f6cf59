-- uses: daily_index
SELECT day, region, index_value,
       row_number() OVER (PARTITION BY day ORDER BY round(index_value, 9) DESC, region)::INT
           AS day_rank,
       count(*) OVER (PARTITION BY day)::INT AS regions
FROM daily_index
