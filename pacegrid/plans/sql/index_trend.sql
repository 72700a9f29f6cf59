-- uses: ranked_days
SELECT t.day, t.region, t.index_value, y.index_value AS previous_value,
       avg(w.index_value) AS week_mean, count(*)::INT AS week_days, t.day_rank,
       y.day_rank - t.day_rank AS rank_gain
FROM ranked_days t
JOIN ranked_days w ON w.region = t.region AND w.day BETWEEN t.day - 6 AND t.day
LEFT JOIN ranked_days y ON y.region = t.region AND y.day = t.day - 1
GROUP BY ALL
