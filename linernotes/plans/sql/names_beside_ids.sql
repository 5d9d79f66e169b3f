WITH lists AS (
    SELECT record_no, [
        [regexp_replace(item, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')
            FOR item IN string_split(regexp_replace(coalesce(c, ''), '[\[\]'']', '', 'g'), ',')]
        FOR c IN [artists, id_artists]
    ] AS sides
    FROM raw_tracks
)
SELECT
    record_no,
    unnest(generate_series(1, greatest(len(sides[1]), len(sides[2]))))::INTEGER AS item_no,
    unnest(sides[1]) AS artist_name,
    unnest(sides[2]) AS artist_id,
    len(sides[1]) = len(sides[2]) AS aligned
FROM lists
