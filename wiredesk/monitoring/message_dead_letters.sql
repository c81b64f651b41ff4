-- uses: decoded_messages
WITH stripped AS (
    SELECT *,
        regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS address,
        regexp_replace(publishedat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS shown
    FROM decoded_messages
), timed AS (
    SELECT *,
    CASE WHEN regexp_full_match(
        shown, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(shown, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS valid_time
    FROM stripped
)
SELECT msg_partition, msg_offset, sent_at, coalesce(octet_length(msg_value), 0) AS value_bytes,
    CASE
        WHEN value_bytes = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(address, '') IN ('', 'NULL', '\N') THEN 'no_url'
        WHEN shown NOT IN ('', 'NULL', '\N') AND valid_time IS NULL THEN 'bad_time'
    END AS reason
FROM timed
WHERE reason IS NOT NULL
