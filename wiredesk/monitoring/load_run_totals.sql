WITH counters AS (
    SELECT load_id, loaded_at, coalesce(len(result_fields) >= 3, false) AS counts,
        [
            try_cast(regexp_extract(field, '^\s*([+-]?\d{1,18})\s*$', 1) AS BIGINT)
            FOR field IN result_fields
        ] AS numbers
    FROM load_results
)
SELECT load_id, min(loaded_at) AS loaded_at, count(*) FILTER (counts) AS files_processed,
    coalesce(sum(numbers[2]) FILTER (counts), 0)::BIGINT AS rows_loaded,
    coalesce(sum(numbers[3]) FILTER (counts), 0)::BIGINT AS errors,
    errors > 0 AS has_errors
FROM counters
GROUP BY load_id
