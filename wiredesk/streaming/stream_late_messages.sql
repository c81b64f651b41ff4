SELECT msg_partition, msg_offset, sent_at,
    max(sent_at) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(sent_at)) // 1000000 AS late_by_s
FROM topic_messages
QUALIFY sent_at < newest_before - INTERVAL 10 MINUTE
