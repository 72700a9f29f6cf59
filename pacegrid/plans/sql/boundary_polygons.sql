-- The usable boundaries.
WITH parsed AS (
    SELECT *, if(json_valid(geojson), geojson, NULL)::JSON AS document FROM boundaries
), nested AS (
    SELECT *, CASE document ->> 'type' WHEN 'Polygon' THEN json_array(document -> 'coordinates')
                                       WHEN 'MultiPolygon' THEN document -> 'coordinates' END AS raw
    FROM parsed
), typed AS (
    SELECT boundary_id, admin_level, istat, try_cast(raw AS DOUBLE[][][][]) AS shapes
    FROM nested WHERE regexp_full_match(raw::VARCHAR, '[-+0-9.eE,\[\]]+')
)
SELECT * FROM typed
WHERE len(shapes) > 0
  AND list_bool_and(list_transform(shapes, lambda p: coalesce(len(p) > 0, false)))
  AND list_bool_and(list_transform(flatten(shapes),
                                   lambda r: coalesce(len(r) >= 4 AND r[1] = r[-1], false)))
  AND list_bool_and(list_transform(flatten(flatten(shapes)),
                                   lambda v: coalesce(list_count(v) = greatest(len(v), 2), false)))
