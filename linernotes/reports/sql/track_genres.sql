-- uses: credits, genre_tags, latest_tracks
FROM (SELECT DISTINCT TrackId, GenreName AS genre FROM credits JOIN genre_tags USING (ArtistId))
JOIN latest_tracks USING (TrackId)
