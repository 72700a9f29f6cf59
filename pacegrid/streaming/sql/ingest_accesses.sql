-- uses: merged_documents
SELECT doc_id, city_code, place_id, epoch_s, day, typology, region, accesses
FROM merged_documents WHERE topic = 'facilities'
