-- uses: boundary_polygons
WITH RECURSIVE unserved AS (
    SELECT istat, population FROM municipalities ANTI JOIN places USING (istat)
), corners AS (
    SELECT istat, unnest(flatten(flatten(shapes)))[:2] AS corner
    FROM boundary_polygons JOIN unserved USING (istat) WHERE admin_level = 'municipality'
), links AS MATERIALIZED (
    SELECT DISTINCT a.istat AS one, b.istat AS other FROM corners a JOIN corners b USING (corner)
), reached(one, other) AS (
    SELECT istat, istat FROM unserved
    UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS istat, min(other) AS desert_id, count(*) AS desert_size,
       coalesce(sum(population), 0)::BIGINT AS desert_population
FROM reached JOIN unserved ON unserved.istat = other GROUP BY one
