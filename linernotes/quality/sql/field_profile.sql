-- The row without a record_no makes every field appear even if there are no records.
WITH cells AS (
    SELECT 'tracks' AS dataset, record_no, field, coalesce(text, '') AS text
    FROM (FROM raw_tracks UNION ALL BY NAME SELECT NULL AS record_no)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE record_no)))
    UNION ALL
    SELECT 'artists', record_no, field, coalesce(text, '')
    FROM (FROM raw_artists UNION ALL BY NAME SELECT NULL AS record_no)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE record_no)))
),
parsed AS (
    SELECT
        *,
        field NOT IN ('id', 'name', 'artists', 'id_artists', 'release_date', 'genres') AS is_numeric,
        TRY_CAST(CASE
            WHEN field IN ('popularity', 'duration_ms', 'explicit', 'key', 'mode', 'time_signature', 'followers')
            THEN regexp_extract(text, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1)
            WHEN is_numeric THEN regexp_extract(
                text, '^[\t-\r\pZ\x{FEFF}]*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))', 1
            )
        END AS DOUBLE) AS number
    FROM cells
)
SELECT
    dataset,
    field,
    count(record_no) FILTER (text = '') AS empty_cells,
    count(DISTINCT nullif(text, '')) AS distinct_values,
    max(length(text))::INTEGER AS max_length,
    if(is_numeric, count(*) FILTER (text <> '' AND number IS NULL), NULL) AS unparsable,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM parsed
GROUP BY dataset, field, is_numeric
