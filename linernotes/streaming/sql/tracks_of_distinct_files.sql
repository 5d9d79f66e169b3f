-- uses: track_staging(delivered_tracks)
SELECT * EXCLUDE (raw, items, faults, outcome)
FROM track_staging_of_delivered_tracks
WHERE outcome = 'stored' AND raw.file_id IN (SELECT min(file_id) FROM track_files GROUP BY csv_text)
