SELECT *
FROM raw_tracks
WHERE coalesce(TRY_CAST(regexp_extract(duration_ms, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1) AS DOUBLE) >= 60000, true)
