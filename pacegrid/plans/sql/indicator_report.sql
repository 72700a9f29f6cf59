-- uses: map_indicators, facility_density, canonical_accesses
WITH figures AS (
    FROM map_indicators
    UNION ALL SELECT region, 'ratio', ratio FROM facility_density
    UNION ALL SELECT region, 'accesses', sum(accesses) FROM canonical_accesses GROUP BY region
), scaled AS (
    SELECT *, coalesce(round_even((figure - min(figure) OVER w)
                / nullif(max(figure) OVER w - min(figure) OVER w, 0) * 100, 0) / 100, 0.5) AS score
    FROM figures WHERE region IS NOT NULL AND figure IS NOT NULL WINDOW w AS (PARTITION BY name)
), regions AS (
    SELECT region, map_from_entries(list((name, figure))) AS f,
           map_from_entries(list((name, score))) AS s
    FROM scaled GROUP BY region
)
SELECT region,
       round_even((s['squats'] + s['steps'] + s['pushups'] + s['interest'] + s['ratio']
                   + s['accesses']) / 6 * 100, 0) / 100 AS index_value,
       f['steps'] AS steps, f['squats'] AS squats, f['pushups'] AS pushups,
       f['accesses'] AS gym_accesses, f['interest']::BIGINT AS interest,
       f['ratio'] AS facilities_per100k
FROM regions
