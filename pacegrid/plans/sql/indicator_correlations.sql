-- uses: municipal_figures
WITH names AS (
    SELECT unnest(['mean_pushups', 'mean_squats', 'mean_steps', 'ratio', 'total_accesses']) AS name
), figures AS (
    SELECT istat, name, figure FROM municipal_figures
    UNPIVOT (figure FOR name IN (mean_pushups, mean_squats, mean_steps, ratio, total_accesses))
), ranked AS (
    SELECT a.name AS one, b.name AS other, a.figure AS x, b.figure AS y,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_x,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_y
    FROM figures a JOIN figures b USING (istat)
    WINDOW by_a AS (PARTITION BY a.name, b.name ORDER BY a.figure),
           by_b AS (PARTITION BY a.name, b.name ORDER BY b.figure)
)
SELECT a.name AS indicator_a, b.name AS indicator_b, count(x) AS municipalities,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM names a JOIN names b ON a.name < b.name LEFT JOIN ranked ON one = a.name AND other = b.name
GROUP BY ALL
