-- uses: ranked_days
SELECT * FROM ranked_days WHERE day > (SELECT max(day) - 7 FROM ranked_days)
