-- Every answer of the weather service with its partition and what becomes of it.
SELECT *, floor(epoch(fetched_at))::BIGINT AS epoch_seconds,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR len(json_keys(doc)) = 0 THEN 'bad_body'
            WHEN kafka_partition IS NULL THEN 'unknown_place'
            ELSE 'published' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM provider_responses)
LEFT JOIN place_partitions USING (place_name)
