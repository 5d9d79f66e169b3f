-- uses: deciding_track_messages
SELECT * EXCLUDE (items, outcome, message_id, changed_at) FROM deciding_track_messages WHERE outcome = 'stored'
