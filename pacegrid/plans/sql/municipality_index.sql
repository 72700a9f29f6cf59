-- uses: municipality_indicators
WITH scaled AS (
    SELECT istat, region, coalesce((figure - min(figure) OVER w)
               / nullif(max(figure) OVER w - min(figure) OVER w, 0), 0.5) AS score
    FROM (FROM municipality_indicators WHERE COLUMNS(* EXCLUDE (population)) IS NOT NULL)
    UNPIVOT (figure FOR name IN (ratio, total_accesses, mean_steps, mean_squats, mean_pushups))
    WINDOW w AS (PARTITION BY name)
)
SELECT istat, region, avg(score) AS index_value,
       row_number() OVER (ORDER BY round(index_value, 9) DESC, istat) AS national_rank,
       row_number() OVER (PARTITION BY region ORDER BY round(index_value, 9) DESC, istat)
           AS region_rank
FROM scaled GROUP BY istat, region
