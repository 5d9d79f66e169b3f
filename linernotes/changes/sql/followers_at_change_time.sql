-- uses: track_messages, message_credits, artist_messages, latest_artists
WITH events AS (
    SELECT ArtistId, changed_at, arg_max(if(outcome = 'delete', 0, Followers), message_id) AS fed
    FROM artist_messages
    WHERE outcome <> 'rejected'
    GROUP BY ALL
),
answers AS (
    SELECT message_id, ArtistId, fed, coalesce(fed, Followers, 0) AS value
    FROM message_credits ASOF LEFT JOIN events USING (ArtistId, changed_at) LEFT JOIN latest_artists USING (ArtistId)
)
SELECT
    message_id,
    TrackId AS track_id,
    count(ArtistId) AS artists,
    count(fed) AS from_feed,
    coalesce(sum(value), 0)::BIGINT AS followers
FROM track_messages LEFT JOIN answers USING (message_id)
WHERE outcome = 'stored'
GROUP BY ALL
