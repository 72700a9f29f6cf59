-- uses: map_indicators
WITH scores AS (
    SELECT region, name, CASE WHEN min(figure) OVER w < max(figure) OVER w THEN
        round_even((figure - avg(figure) OVER w) / stddev_samp(figure) OVER w * 100, 0) / 100 + 0.0
        END AS z
    FROM map_indicators WINDOW w AS (PARTITION BY name)
)
SELECT region, max(z) FILTER (name = 'steps') AS z_steps,
       max(z) FILTER (name = 'squats') AS z_squats, max(z) FILTER (name = 'pushups') AS z_pushups,
       max(z) FILTER (name = 'interest') AS z_interest,
       round_even((z_steps + z_squats + z_pushups + z_interest) / 4 * 100, 0) / 100 + 0.0
           AS index_value
FROM scores GROUP BY region
