-- uses: track_staging(raw_tracks)
SELECT *, raw.record_no FROM track_staging_of_raw_tracks WHERE outcome IN ('stored', 'rejected')
