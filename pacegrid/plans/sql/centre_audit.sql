-- uses: municipal_edges
WITH centres AS (SELECT istat AS code, coords.* FROM municipalities), enclosing AS (
    SELECT code, istat AS area, boundary_id, part_no, ring_no
    FROM centres JOIN municipal_edges ON s[2] <= lat AND lat < n[2]
    WHERE lng < s[1] + (lat - s[2]) / (n[2] - s[2]) * (n[1] - s[1])
    GROUP BY ALL HAVING count(*) % 2 = 1
), containing AS (
    SELECT code, area FROM enclosing
    GROUP BY code, area, boundary_id, part_no HAVING list(ring_no) = [1]
)
SELECT code AS istat,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'no_centre'
            WHEN code NOT IN (SELECT e.istat FROM municipal_edges e) THEN 'no_boundary'
            WHEN bool_or(area = code) THEN 'inside' ELSE 'outside' END AS finding,
       min(area) FILTER (area <> code) AS lies_in
FROM centres LEFT JOIN containing USING (code) GROUP BY code, lat, lng
