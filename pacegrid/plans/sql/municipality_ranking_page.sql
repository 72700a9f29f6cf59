-- uses: municipal_means
WITH ranking AS (
    SELECT row_number() OVER (ORDER BY mean_steps DESC, istat) AS steps_rank, istat, municipality,
           mean_steps
    FROM municipal_means JOIN municipalities USING (istat) WHERE mean_steps IS NOT NULL
)
SELECT 'head' AS page_name, * FROM ranking WHERE steps_rank <= 5
UNION ALL SELECT 'tail', * FROM ranking WHERE steps_rank > (SELECT count(*) - 5 FROM ranking)
UNION ALL SELECT 'slice', * FROM ranking WHERE steps_rank BETWEEN 30 AND 41
