SELECT msg_partition, msg_offset, sent_at, octet_length(msg_value)::INTEGER AS value_bytes
FROM topic_messages
