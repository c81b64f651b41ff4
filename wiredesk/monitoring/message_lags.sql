-- Every message with the seconds from its publication time in UTC, if valid, to its sending.
-- uses: decoded_messages
WITH timed AS (
    SELECT *,
    CASE WHEN regexp_full_match(
        shown, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(shown, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS wall_clock,
    regexp_extract(shown, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS shift
    FROM (SELECT *, publishedat AS shown FROM decoded_messages)
)
SELECT msg_partition, msg_offset, sent_at, source, url,
    floor((epoch_us(sent_at) - epoch_us(wall_clock)) / 1e6)::BIGINT
        + if(shift.sign = '-', -60, 60)
        * (60 * ('0' || shift.hours)::BIGINT + ('0' || shift.minutes)::BIGINT) AS lag_s
FROM timed
