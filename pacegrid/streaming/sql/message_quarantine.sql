-- uses: validated_records
SELECT topic, partition_no, offset_no, reason, payload
FROM validated_records WHERE reason IS NOT NULL
