-- uses: stored_track_artists, deciding_track_messages
FROM stored_track_artists ANTI JOIN deciding_track_messages USING (TrackId)
UNION ALL
SELECT (SELECT count(*) FROM stored_track_artists) + row_number() OVER (ORDER BY message_id, item_no), TrackId, item
FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM deciding_track_messages)
WHERE outcome = 'stored' AND length(item) <= 22
