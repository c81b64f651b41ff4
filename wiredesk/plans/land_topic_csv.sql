-- uses: expand_struct
SELECT nullif(regexp_replace(COLUMNS(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "\0"
FROM expand_struct
