-- uses: kept_tracks
SELECT * EXCLUDE (raw, items, faults, outcome, record_no)
FROM kept_tracks
WHERE outcome = 'stored'
QUALIFY record_no = max(record_no) OVER (PARTITION BY TrackId)
