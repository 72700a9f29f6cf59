-- uses: register_entries
SELECT code AS province, record ->> 'provincia' AS province_name
FROM register_entries WHERE kind = 'provinces' AND is_current
