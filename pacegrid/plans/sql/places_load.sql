-- uses: sport_features, features_in_municipality, province_load
SELECT feature_id AS place_id, place_name, typology, istat
FROM sport_features JOIN features_in_municipality USING (feature_id)
JOIN municipalities USING (istat) JOIN province_load USING (province)
