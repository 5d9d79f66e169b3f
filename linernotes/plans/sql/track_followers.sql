-- uses: stored_tracks, stored_track_artists, stored_artists
SELECT TrackId, TrackName, track.Popularity, Energy, Danceability, coalesce(sum(Followers), 0)::BIGINT AS Followers
FROM stored_tracks track
LEFT JOIN (stored_track_artists JOIN stored_artists USING (ArtistId)) USING (TrackId)
GROUP BY ALL
