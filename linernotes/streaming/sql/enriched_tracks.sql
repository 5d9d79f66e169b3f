-- uses: track_messages, stored_artists
WITH links AS (FROM (SELECT message_id, unnest(items) AS ArtistId FROM track_messages) WHERE length(ArtistId) <= 22)
SELECT
    message_id, TrackId, TrackName, track.Popularity, Energy, Danceability,
    coalesce(sum(artist.Followers), 0)::BIGINT AS Followers,
    count(links.ArtistId) - count(ArtistName) AS unknown_credits
FROM track_messages track
LEFT JOIN links USING (message_id)
LEFT JOIN stored_artists artist USING (ArtistId)
WHERE outcome = 'stored'
GROUP BY ALL
