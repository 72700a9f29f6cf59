-- uses: sport_features
WITH distances AS (
    SELECT istat, typology, feature_id,
           2 * 6371000 * asin(least(1, sqrt(sin(radians(f.lat - coords.lat) / 2) ^ 2
               + cos(radians(f.lat)) * cos(radians(coords.lat))
               * sin(radians(f.lng - coords.lng) / 2) ^ 2))) AS metres
    FROM municipalities, sport_features f
    WHERE abs(coords.lat) <= 90 AND abs(coords.lng) <= 180
      AND abs(f.lat) <= 90 AND abs(f.lng) <= 180
    QUALIFY metres <= min(metres) OVER (PARTITION BY istat, typology) + 0.001
)
SELECT istat, typology, min(feature_id) AS feature_id, min(metres) AS distance_m
FROM distances GROUP BY ALL
