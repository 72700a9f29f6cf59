-- uses: merged_activity_docs as activity_docs, merged_access_docs as access_docs, daily_index
SELECT * FROM daily_index
