-- uses: register_arrays
WITH records AS (
    SELECT file_id, kind, unnest(document -> '$[*]') AS record,
           generate_subscripts(document -> '$[*]', 1) AS record_no
    FROM register_arrays WHERE readable
), keyed AS (
    SELECT *,
           CASE WHEN json_type(record, 'istat') LIKE '%BIGINT'
                  OR regexp_full_match(record ->> 'istat', '[0-9]+')
                THEN try_cast(record ->> 'istat' AS BIGINT) END AS istat,
           CASE WHEN kind <> 'provinces' THEN istat::VARCHAR
                WHEN (record ->> 'provincia') <> '' THEN nullif(record ->> 'sigla', '') END AS code
    FROM records
)
SELECT *, code IS NOT NULL AND row_number() OVER (
              PARTITION BY kind, code ORDER BY file_id DESC, record_no DESC) = 1 AS is_current
FROM keyed
