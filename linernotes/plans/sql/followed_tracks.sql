-- uses: stored_tracks, stored_track_artists, stored_artists
SELECT DISTINCT *
FROM stored_tracks
WHERE TrackId IN (SELECT TrackId FROM stored_track_artists JOIN stored_artists USING (ArtistId) WHERE Followers > 0)
