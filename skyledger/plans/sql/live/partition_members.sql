SELECT kafka_partition, list(place_name ORDER BY place_name) AS places, count(*) AS place_count,
       count(*) OVER () AS total_partitions, (SELECT count(*) FROM place_partitions) AS total_places
FROM place_partitions
GROUP BY kafka_partition
