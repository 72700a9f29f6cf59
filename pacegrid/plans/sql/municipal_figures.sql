-- uses: municipal_means
SELECT istat, population, coalesce(n, 0) AS facilities,
       if(population > 0, facilities / population * 100000, NULL) AS ratio,
       (SELECT sum(accesses) FROM access_docs WHERE city_code = m.istat) AS total_accesses,
       mean_steps, mean_squats, mean_pushups
FROM municipalities m JOIN municipal_means USING (istat)
LEFT JOIN (SELECT istat, count(*) AS n FROM places GROUP BY istat) USING (istat)
