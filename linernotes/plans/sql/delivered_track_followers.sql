-- uses: track_staging(delivered_tracks), artist_staging(delivered_artists)
WITH tracks AS (FROM track_staging_of_delivered_tracks WHERE outcome = 'stored'),
artists AS (SELECT ArtistId, Followers FROM artist_staging_of_delivered_artists WHERE outcome = 'stored'),
links AS (SELECT TrackId, unnest(items) AS ArtistId FROM tracks)
SELECT TrackId, TrackName, Popularity, Energy, Danceability, coalesce(sum(Followers), 0)::BIGINT AS Followers
FROM tracks LEFT JOIN (links JOIN artists USING (ArtistId)) USING (TrackId)
GROUP BY ALL
