-- uses: regional_index
WITH rates AS (
    SELECT region, feed, total / population AS rate
    FROM (SELECT region, COLUMNS('total_')::DOUBLE FROM activity_scores)
         UNPIVOT (total FOR feed IN (total_accesses, total_steps, total_squats, total_pushups))
    JOIN facility_density USING (region) SEMI JOIN regional_index USING (region)
), scaled AS (
    SELECT region,
           coalesce((rate - min(rate) OVER w) / nullif(max(rate) OVER w - min(rate) OVER w, 0), 0.5)
               AS score
    FROM rates WINDOW w AS (PARTITION BY feed)
), indexes AS (
    SELECT region, index_value, (norm_ratio + norm_interest + sum(score)) / 6 AS per_capita_value
    FROM regional_index JOIN scaled USING (region)
    GROUP BY region, index_value, norm_ratio, norm_interest
)
SELECT *, row_number() OVER (ORDER BY round(index_value, 9) DESC, region)::INT AS index_rank,
       row_number() OVER (ORDER BY round(per_capita_value, 9) DESC, region)::INT AS per_capita_rank
FROM indexes
