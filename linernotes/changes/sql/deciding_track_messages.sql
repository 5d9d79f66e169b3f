-- uses: track_messages
FROM track_messages
WHERE outcome <> 'rejected'
QUALIFY row_number() OVER (PARTITION BY TrackId ORDER BY changed_at DESC, message_id DESC) = 1
