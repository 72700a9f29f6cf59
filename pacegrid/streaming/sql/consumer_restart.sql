-- uses: streamed_documents
SELECT topic, day, sum(messages)::BIGINT AS messages, count(*) AS documents,
       sum(coalesce(accesses, quantity_sum)) AS total
FROM streamed_documents GROUP BY topic, day
