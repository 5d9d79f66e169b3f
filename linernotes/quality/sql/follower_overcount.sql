-- uses: track_followers, credits, latest_artists
SELECT TrackId AS track_id, reported, coalesce(once, 0)::BIGINT AS corrected, reported - corrected AS excess
FROM (SELECT TrackId, max(Followers) AS reported FROM track_followers GROUP BY TrackId)
LEFT JOIN (SELECT TrackId, sum(Followers) AS once FROM credits JOIN latest_artists USING (ArtistId) GROUP BY TrackId)
    USING (TrackId)
WHERE excess <> 0
