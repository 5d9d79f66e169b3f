WITH parsed AS (
    SELECT
        record_no,
        TRY_CAST(regexp_extract(
            COLUMNS(['popularity', 'duration_ms', 'explicit', 'key', 'mode', 'time_signature']),
            '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1
        ) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS('energy|ness$|valence|tempo|danceability'),
            '^[\t-\r\pZ\x{FEFF}]*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))', 1
        ) AS DOUBLE),
        string_split(coalesce(release_date, ''), '-') AS pieces
    FROM raw_tracks
)
SELECT
    record_no, popularity, duration_ms, explicit, key, mode, time_signature,
    nullif(nullif(COLUMNS('^(energy|.*ness|valence|tempo)$'), 'inf'::DOUBLE), '-inf'::DOUBLE) AS '\1',
    CASE WHEN danceability > 0.6 THEN 'High' WHEN danceability >= 0.5 THEN 'Medium' ELSE 'Low' END AS danceability,
    pieces[1] AS release_year,
    pieces[2] AS release_month,
    pieces[3] AS release_day
FROM parsed
