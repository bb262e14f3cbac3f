SELECT kafka_partition, place_name, row_number() OVER (PARTITION BY kafka_partition ORDER BY place_name) AS place_no,
       count(*) OVER (PARTITION BY kafka_partition) AS place_count,
       count(DISTINCT kafka_partition) OVER () AS total_partitions, count(*) OVER () AS total_places
FROM place_partitions
