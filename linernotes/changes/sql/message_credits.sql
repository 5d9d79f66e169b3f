-- uses: track_messages
SELECT DISTINCT message_id, changed_at, TrackId, ArtistId
FROM (SELECT *, unnest(items) AS ArtistId FROM track_messages)
WHERE outcome = 'stored' AND length(ArtistId) BETWEEN 1 AND 22
