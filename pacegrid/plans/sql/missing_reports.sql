-- uses: canonical_accesses
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM canonical_accesses
), silent AS (
    SELECT place_id, day FROM places, calendar
    EXCEPT SELECT place_id, day FROM canonical_accesses WHERE accesses IS NOT NULL
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY place_id ORDER BY day)::INT AS run FROM silent
)
SELECT place_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM runs GROUP BY place_id, run
