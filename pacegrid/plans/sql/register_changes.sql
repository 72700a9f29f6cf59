-- uses: canonical_municipalities, municipality_load
WITH compared AS (
    SELECT coalesce(o.istat, n.istat) AS code,
           CASE WHEN o.istat IS NULL THEN 'added' WHEN n.istat IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(', ', if(o.municipality IS DISTINCT FROM n.municipality, 'municipality', NULL),
                     if(o.province IS DISTINCT FROM n.province, 'province', NULL),
                     if(o.region IS DISTINCT FROM n.region, 'region', NULL),
                     if(o.population IS DISTINCT FROM n.population, 'population', NULL),
                     if(coalesce(o.coords.lat <> n.lat OR o.coords.lng <> n.lng, false)
                        OR (o.coords.lat + o.coords.lng IS NULL) <> (n.lat IS NULL),
                        'coords', NULL)) AS fields
    FROM canonical_municipalities o FULL JOIN municipality_load n ON n.istat = o.istat
)
SELECT code AS istat, change_kind, if(change_kind = 'changed', fields, NULL) AS changed_fields,
       (SELECT count(*) FROM places p WHERE p.istat = code) AS facilities
FROM compared WHERE change_kind <> 'changed' OR fields <> ''
