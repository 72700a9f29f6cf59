-- uses: delivered_shares
SELECT m.istat, municipality, region, population, m.sporty_pop AS old_sporty_pop,
       if(s.istat IS NULL, m.sporty_pop, new_share) AS sporty_pop, s.istat IS NOT NULL AS updated
FROM municipalities m LEFT JOIN delivered_shares s ON s.istat = m.istat
