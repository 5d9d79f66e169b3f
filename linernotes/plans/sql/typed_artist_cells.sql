SELECT
    record_no,
    coalesce(id, '') AS id,
    coalesce(name, '') AS name,
    TRY_CAST(coalesce(nullif(regexp_extract(followers, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1), ''), '0') AS BIGINT)
        AS followers,
    TRY_CAST(coalesce(nullif(regexp_extract(popularity, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1), ''), '0') AS BIGINT)
        AS popularity
FROM raw_artists
