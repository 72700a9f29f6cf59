-- uses: register_entries
SELECT code AS province,
       try_cast(regexp_extract(record ->> 'num_comuni', '^[0-9]+$') AS BIGINT)
           AS declared_municipalities,
       try_cast(regexp_extract(record ->> 'residenti', '^[0-9]+$') AS BIGINT)
           AS declared_population,
       count(m.istat) AS municipalities, coalesce(sum(m.population), 0)::BIGINT AS population,
       coalesce(sum(m.population), 0) / nullif(declared_population, 0) - 1 AS population_gap
FROM register_entries LEFT JOIN municipalities m ON m.province = code
WHERE kind = 'provinces' AND is_current GROUP BY code, record
