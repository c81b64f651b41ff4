SELECT load_id, counter,
    coalesce(try_cast(regexp_extract(counter, '^\s*([+-]?\d{1,18})\s*$', 1) AS BIGINT), 0) AS value
FROM (SELECT load_id, unnest(result_fields[2:3]) AS counter FROM load_results)
