SELECT msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_messages,
    lag(sent_at) OVER in_order AS sent_before,
    sent_at AS sent_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
