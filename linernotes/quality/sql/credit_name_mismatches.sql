-- uses: names_beside_ids, kept_tracks, latest_artists
WITH known AS (
    SELECT
        ArtistId AS artist_id,
        ArtistName AS stored_name,
        regexp_replace(
            regexp_replace(ArtistName, '[\[\]'']', '', 'g'), '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'
        ) AS expected
    FROM latest_artists
)
SELECT
    artist_id,
    artist_name AS credited_name,
    stored_name,
    count(DISTINCT record_no) AS records,
    lower(artist_name) = lower(expected) AS case_only
FROM names_beside_ids JOIN known USING (artist_id)
WHERE aligned AND artist_id <> '' AND artist_name NOT IN ('', expected)
    AND record_no IN (SELECT record_no FROM kept_tracks WHERE outcome = 'stored')
GROUP BY ALL
