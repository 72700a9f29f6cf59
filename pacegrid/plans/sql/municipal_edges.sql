-- uses: boundary_polygons
-- Every edge of a municipality's boundary, from its southern end s to its northern end n.
WITH parts AS (
    SELECT boundary_id, istat, generate_subscripts(shapes, 1) AS part_no, unnest(shapes) AS part
    FROM boundary_polygons WHERE admin_level = 'municipality' AND istat IS NOT NULL
), rings AS (
    SELECT * EXCLUDE (part), generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
    FROM parts
)
SELECT * EXCLUDE (a, b), if(a[2] < b[2], a, b) AS s, if(a[2] < b[2], b, a) AS n
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
