-- uses: staged_records
WITH offsets AS (
    SELECT source, publishedat,
        regexp_extract(shown, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS part,
        if(part['sign'] = '-', -60, 60)
            * (60 * ('0' || part['hours'])::BIGINT + ('0' || part['minutes'])::BIGINT) AS shift_s
    FROM staged_records
    WHERE publishedat IS NOT NULL
)
SELECT source, count(*) AS records, count(*) FILTER (shift_s <> 0) AS shifted,
    count(*) FILTER (publishedat::DATE <> (publishedat - to_seconds(shift_s))::DATE) AS wrong_day,
    max(abs(shift_s)) AS largest_shift_s
FROM offsets
GROUP BY source
HAVING shifted > 0
