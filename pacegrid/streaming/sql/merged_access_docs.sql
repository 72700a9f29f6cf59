-- uses: merged_documents
SELECT doc_id, epoch_s, city_code, place_id, typology, region, accesses
FROM merged_documents WHERE topic = 'facilities'
