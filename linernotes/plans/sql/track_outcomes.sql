-- uses: track_staging(raw_tracks)
SELECT raw.record_no, TrackId, outcome FROM track_staging_of_raw_tracks
