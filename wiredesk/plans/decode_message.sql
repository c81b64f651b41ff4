-- uses: decoded_messages
SELECT msg_partition, msg_offset, sent_at, message_text FROM decoded_messages
