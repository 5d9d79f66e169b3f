-- uses: stored_tracks, stored_track_artists, stored_artists
SELECT
    TrackId, TrackName, track.Popularity, ReleaseYear, ArtistId, ArtistName, Followers,
    coalesce(Followers > 0, false) AS followed
FROM stored_tracks track
LEFT JOIN stored_track_artists USING (TrackId)
LEFT JOIN stored_artists USING (ArtistId)
