-- uses: decoded_messages
SELECT msg_partition, msg_offset,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    list_count([title, source, publishedat, url])::INTEGER AS filled_fields
FROM decoded_messages
