-- uses: register_entries
SELECT istat, CASE WHEN json_type(record, 'sporty_pop') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN try_cast(record ->> 'sporty_pop' AS DECIMAL(3, 2)) END AS new_share
FROM register_entries WHERE kind = 'shares' AND is_current
