-- Every message with the reason why it is invalid, if it is, and its number among the copies of its reading.
SELECT *,
       row_number() OVER (PARTITION BY reason, governorate, seconds ORDER BY kafka_partition, kafka_offset) AS copy_no
FROM (
    SELECT *, doc ->> '$.governorate' AS governorate, try_cast(doc ->> '$.timestamp' AS BIGINT) AS seconds,
           CASE WHEN msg_value IS NULL OR regexp_full_match(msg_value, '\s*') THEN 'empty'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.governorate') IS DISTINCT FROM 'VARCHAR' THEN 'no_governorate'
                WHEN coalesce(json_type(doc, '$.timestamp'), '') NOT LIKE '%BIGINT'
                     OR seconds IS NULL OR seconds NOT BETWEEN -9223372036854 AND 9223372036854
                THEN 'no_timestamp' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc FROM topic_messages)
)
