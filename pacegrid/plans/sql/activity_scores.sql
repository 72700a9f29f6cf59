-- uses: feed_scores
SELECT * EXCLUDE (overall, day) FROM feed_scores WHERE overall
