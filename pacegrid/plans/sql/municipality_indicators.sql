-- uses: municipal_figures, canonical_municipalities
SELECT istat, region, f.* EXCLUDE (istat)
FROM municipal_figures f JOIN canonical_municipalities USING (istat)
