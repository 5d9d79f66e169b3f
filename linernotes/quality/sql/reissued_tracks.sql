-- uses: latest_tracks, credits
WITH songs AS (
    SELECT *, lower(regexp_replace(TrackName, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')) AS title
    FROM latest_tracks
    JOIN (SELECT TrackId, list(ArtistId ORDER BY ArtistId) AS artists FROM credits GROUP BY TrackId) USING (TrackId)
)
SELECT
    TrackId AS track_id,
    first_value(TrackId) OVER by_age AS original_id,
    count(*) OVER (PARTITION BY title, artists) AS group_size,
    (ReleaseYear - first_value(ReleaseYear) OVER by_age)::INTEGER AS years_later
FROM songs
WHERE title <> ''
WINDOW by_age AS (
    PARTITION BY title, artists ORDER BY ReleaseYear, ReleaseMonth NULLS FIRST, ReleaseDay NULLS FIRST, TrackId
)
QUALIFY group_size > 1
