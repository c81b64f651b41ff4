-- Every message with its JSON value, if it has one, and its four fields.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS message_text FROM topic_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(message_text) THEN message_text::JSON END AS doc FROM texts
)
SELECT *,
    doc ->> '$.title' AS title,
    doc ->> '$.source' AS source,
    doc ->> '$.publishedAt' AS publishedat,
    doc ->> '$.url' AS url
FROM parsed
