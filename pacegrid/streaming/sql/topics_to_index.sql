-- uses: merged_activity_docs as activity_docs, merged_access_docs as access_docs, regional_index
SELECT region, total_accesses, total_steps, total_squats, total_pushups, index_value, as_of
FROM regional_index JOIN activity_scores USING (region)
