-- uses: sport_features
WITH RECURSIVE points AS (
    FROM sport_features WHERE abs(lat) <= 90 AND abs(lng) <= 180
), links AS MATERIALIZED (
    SELECT a.feature_id AS one, b.feature_id AS other
    FROM points a JOIN points b USING (typology)
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2))) <= 50
), reached AS (
    FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT feature_id, typology, min(other) AS site_id, count(*) AS site_size
FROM points JOIN reached ON one = feature_id GROUP BY ALL
