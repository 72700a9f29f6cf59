-- One step per turn, where the job uses a closed form.
WITH RECURSIVE counts AS (
    SELECT istat, typology, count(*) AS facilities FROM places GROUP BY ALL
), takers AS (
    SELECT istat, typology, fraction, row_number() OVER (PARTITION BY istat ORDER BY turn) AS seat,
           count(*) OVER (PARTITION BY istat) AS seats
    FROM counts JOIN (VALUES
        (1, 'fitness_centre', 1 / 3), (2, 'swimming_pool', 1 / 3), (3, 'stadium', 1 / 3),
        (4, 'swimming_area', 3 / 4), (5, 'ice_rink', 1 / 5)) turns(turn, typology, fraction)
        USING (typology)
), steps(istat, seat, taken, remainder) AS (
    SELECT istat, seat, fraction, 1 - fraction FROM takers WHERE seat = 1
    UNION ALL
    SELECT t.istat, t.seat, remainder * fraction, remainder * (1 - fraction)
    FROM steps s JOIN takers t ON t.istat = s.istat AND t.seat = s.seat % seats + 1
    WHERE t.seat > 1 OR remainder > 0.1
), shares AS (
    SELECT istat, typology,
           if(seats = 1, 1, sum(taken) + min(min(remainder)) OVER (PARTITION BY istat) / seats)
               AS share
    FROM steps JOIN takers USING (istat, seat) GROUP BY istat, typology, seats
)
SELECT istat, typology, facilities, coalesce(share, 0) AS share
FROM counts LEFT JOIN shares USING (istat, typology)
