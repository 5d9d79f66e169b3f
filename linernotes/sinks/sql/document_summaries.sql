-- uses: latest_tracks, latest_artists, credits, genre_tags
WITH casts AS (
    SELECT TrackId, string_agg(ArtistId, '|' ORDER BY ArtistId) AS artist_ids, sum(Followers) AS followers
    FROM credits LEFT JOIN latest_artists USING (ArtistId)
    GROUP BY TrackId
),
tags AS (
    SELECT TrackId, string_agg(DISTINCT GenreName, '|' ORDER BY GenreName) AS genres
    FROM credits JOIN genre_tags USING (ArtistId)
    GROUP BY TrackId
)
SELECT
    TrackId AS track_id,
    TrackName AS track_name,
    ReleaseYear::INTEGER AS release_year,
    coalesce(artist_ids, '') AS artist_ids,
    coalesce(genres, '') AS genres,
    coalesce(followers, 0)::BIGINT AS followers
FROM latest_tracks LEFT JOIN casts USING (TrackId) LEFT JOIN tags USING (TrackId)
