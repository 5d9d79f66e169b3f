-- uses: credits, genre_tags, latest_artists, latest_tracks
WITH candidates AS (
    SELECT DISTINCT TrackId, GenreName
    FROM credits JOIN genre_tags USING (ArtistId) JOIN latest_artists USING (ArtistId)
    WHERE Followers > 0
)
SELECT
    GenreName AS genre,
    ReleaseYear::INTEGER AS release_year,
    count(*) AS candidates,
    max(t.Energy) AS energy,
    first(TrackId ORDER BY t.Energy DESC, TrackId) AS track_id,
    first(TrackName ORDER BY t.Energy DESC, TrackId) AS track_name
FROM candidates JOIN latest_tracks t USING (TrackId)
GROUP BY ALL
