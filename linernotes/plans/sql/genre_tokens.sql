WITH lists AS (
    SELECT *, string_split(regexp_replace(regexp_replace(coalesce(genres, ''), '\[', ''), '\]', ''), ' ') AS pieces
    FROM raw_artists
)
SELECT
    record_no,
    generate_subscripts(pieces, 1)::INTEGER AS item_no,
    coalesce(id, '') AS artist_id,
    regexp_replace(unnest(pieces), '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g') AS token
FROM lists
