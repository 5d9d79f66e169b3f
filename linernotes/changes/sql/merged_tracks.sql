-- uses: stored_tracks, deciding_track_messages, added_tracks
FROM stored_tracks ANTI JOIN deciding_track_messages USING (TrackId)
UNION ALL
FROM added_tracks
