-- uses: regional_index
SELECT as_of, row_number() OVER (ORDER BY region)::INT AS entry_no, region, index_value
FROM regional_index
