-- uses: municipal_edges
-- Every point is tried against every edge at its latitude.
WITH points AS (SELECT DISTINCT feature_id, lat, lng FROM map_features), enclosing AS (
    SELECT feature_id, istat, boundary_id, part_no, ring_no
    FROM points JOIN municipal_edges ON s[2] <= lat AND lat < n[2]
    WHERE lng < s[1] + (lat - s[2]) / (n[2] - s[2]) * (n[1] - s[1])
    GROUP BY ALL HAVING count(*) % 2 = 1
), containing AS (
    SELECT feature_id, istat FROM enclosing
    GROUP BY feature_id, istat, boundary_id, part_no HAVING list(ring_no) = [1]
)
SELECT feature_id, min(istat) AS istat, count(DISTINCT istat)::INT AS matches
FROM points LEFT JOIN containing USING (feature_id) GROUP BY feature_id
