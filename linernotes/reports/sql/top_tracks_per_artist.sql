-- uses: credits, latest_tracks
SELECT
    ArtistId AS artist_id,
    (row_number() OVER (PARTITION BY ArtistId ORDER BY Popularity DESC, TrackId))::INTEGER AS place,
    TrackId AS track_id,
    TrackName AS track_name,
    Popularity AS popularity
FROM credits JOIN latest_tracks USING (TrackId)
QUALIFY place <= 3
