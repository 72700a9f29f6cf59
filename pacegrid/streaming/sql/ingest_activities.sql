-- uses: merged_documents
SELECT doc_id, city_code, activity_type, epoch_s, day, region, len(quantities) AS readings,
       total_quantity
FROM merged_documents WHERE topic = 'activities'
