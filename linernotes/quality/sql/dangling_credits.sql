-- uses: stored_track_artists, stored_artists
WITH dangling AS (
    SELECT ArtistId AS id, count(*) AS link_rows, count(DISTINCT TrackId) AS tracks
    FROM stored_track_artists ANTI JOIN stored_artists USING (ArtistId)
    WHERE ArtistId <> ''
    GROUP BY ArtistId
),
loose AS (
    SELECT *, translate(
        regexp_replace(id, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS loose_id
    FROM (FROM dangling UNION ALL BY NAME SELECT id FROM raw_artists)
)
SELECT
    credit.id AS artist_id,
    credit.link_rows,
    credit.tracks,
    CASE WHEN bool_or(raw.id = credit.id) THEN 'rejected' WHEN count(raw.id) > 0 THEN 'near_match' ELSE 'missing' END
        AS cause,
    if(cause = 'near_match', min(raw.id), NULL) AS near_id
FROM loose credit LEFT JOIN loose raw ON raw.loose_id = credit.loose_id AND raw.link_rows IS NULL
WHERE credit.link_rows IS NOT NULL
GROUP BY credit.id, credit.link_rows, credit.tracks
