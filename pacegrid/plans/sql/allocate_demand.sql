-- uses: typology_shares, sporty_cohorts
SELECT place_id, istat, typology,
       floor(sqrt(if(active >= 0, active, NULL)) * share / facilities + 1e-9)::BIGINT
           AS expected_accesses
FROM places JOIN sporty_cohorts USING (istat) JOIN typology_shares USING (istat, typology)
