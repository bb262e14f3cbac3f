SELECT kafka_partition, kafka_offset, msg_key, msg_value, reason FROM judged_messages WHERE reason IS NOT NULL
