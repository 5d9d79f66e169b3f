-- uses: stored_track_artists
SELECT DISTINCT TrackId, ArtistId FROM stored_track_artists WHERE TrackId <> '' AND ArtistId <> ''
