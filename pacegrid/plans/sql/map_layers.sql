-- uses: map_indicators, zscore_index
WITH figures AS (
    FROM map_indicators UNION ALL SELECT region, 'index', index_value FROM zscore_index
), outlines AS (
    SELECT b.*, coalesce(a.region, reg_name) AS region,
           unnest(['steps', 'squats', 'pushups', 'interest', 'index']) AS name
    FROM boundaries b LEFT JOIN region_aliases a ON alias_name = reg_name
    WHERE admin_level = 'region'
)
SELECT boundary_id, name AS layer, reg_name, region, figure AS layer_value, geojson
FROM outlines LEFT JOIN figures USING (region, name)
