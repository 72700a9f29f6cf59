SELECT DISTINCT feature_id, tags['name'] AS place_name, tags['leisure'] AS typology, lat, lng
FROM map_features
WHERE typology IN (
    'fitness_centre', 'sport_centre', 'ice_rink', 'stadium', 'swimming_area', 'swimming_pool')
