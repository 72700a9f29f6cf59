-- uses: regional_index
SELECT region, replace(name, 'norm_', '') AS omitted,
       (6 * index_value - score) / 5 AS reduced_value,
       row_number() OVER (PARTITION BY name ORDER BY round(index_value, 9) DESC, region)::INT
           AS full_rank,
       row_number() OVER (PARTITION BY name ORDER BY round(reduced_value, 9) DESC, region)::INT
           AS reduced_rank
FROM regional_index UNPIVOT (score FOR name IN (
    norm_ratio, norm_interest, norm_accesses, norm_steps, norm_squats, norm_pushups))
