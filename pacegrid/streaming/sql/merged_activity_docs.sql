-- uses: merged_documents
SELECT doc_id, epoch_s, city_code, region, activity_type, activity
FROM merged_documents WHERE topic = 'activities'
