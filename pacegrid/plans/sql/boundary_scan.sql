-- uses: boundary_polygons
WITH parts AS (
    SELECT boundary_id, shapes, flatten(shapes) AS rings,
           list_transform(flatten(flatten(shapes)), lambda v: v[1]) AS lngs,
           list_transform(flatten(flatten(shapes)), lambda v: v[2]) AS lats
    FROM boundary_polygons
)
SELECT boundary_id, admin_level, istat, reg_name, shapes IS NOT NULL AS usable,
       len(shapes)::INT AS polygons, (len(rings) - len(shapes))::INT AS holes,
       (len(lngs) - len(rings))::INT AS vertices, list_min(lngs) AS min_lng,
       list_max(lngs) AS max_lng, list_min(lats) AS min_lat, list_max(lats) AS max_lat
FROM boundaries LEFT JOIN parts USING (boundary_id)
