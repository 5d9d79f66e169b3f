-- uses: track_messages
SELECT message_id, changed_at, * EXCLUDE (items, outcome, message_id, changed_at)
FROM track_messages
WHERE outcome = 'stored'
