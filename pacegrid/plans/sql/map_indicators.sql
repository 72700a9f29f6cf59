-- uses: regional_means_export, interest_score
SELECT region, activity_type AS name, mean_quantity AS figure FROM regional_means_export
UNION ALL SELECT region, 'interest', interest FROM interest_score
