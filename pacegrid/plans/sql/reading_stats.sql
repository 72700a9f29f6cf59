WITH figures AS (
    SELECT feed, figure::DOUBLE AS figure
    FROM device_logs UNPIVOT INCLUDE NULLS (figure FOR feed IN (steps, squats, pushups))
    UNION ALL SELECT 'accesses', accesses FROM access_docs
)
SELECT feeds.feed, count(figure) AS filled, count(figures.feed) - count(figure) AS missing,
       min(figure) AS min_value, max(figure) AS max_value, avg(figure) AS mean_value,
       stddev_samp(figure) AS sd_value
FROM (VALUES ('steps'), ('squats'), ('pushups'), ('accesses')) feeds(feed)
LEFT JOIN figures ON figures.feed = feeds.feed
GROUP BY feeds.feed
