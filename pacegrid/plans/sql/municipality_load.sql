-- uses: register_entries
WITH latest AS (FROM register_entries WHERE is_current), cities AS (
    SELECT c.istat, c.record, nullif(coalesce(p.record, c.record) ->> 'regione', '') AS spelling,
           try_cast(g.record ->> 'lat' AS DOUBLE) AS y, try_cast(g.record ->> 'lng' AS DOUBLE) AS x
    FROM latest c
    LEFT JOIN latest p ON p.kind = 'patches' AND p.istat = c.istat
    LEFT JOIN latest g ON g.kind = 'geo' AND g.istat = c.istat
    WHERE c.kind = 'cities'
)
SELECT istat, nullif(record ->> 'comune', '') AS municipality,
       nullif(record ->> 'provincia', '') AS province, coalesce(region, spelling) AS region,
       CASE WHEN json_type(record, 'population') LIKE '%BIGINT'
              OR regexp_full_match(record ->> 'population', '[0-9]+')
            THEN try_cast(record ->> 'population' AS BIGINT) END AS population,
       if(isfinite(x) AND isfinite(y), y, NULL) AS lat,
       if(isfinite(x) AND isfinite(y), x, NULL) AS lng
FROM cities LEFT JOIN region_aliases ON alias_name = spelling
