-- uses: kept_tracks
SELECT record_no, TrackId, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item
FROM kept_tracks
WHERE outcome = 'stored'
