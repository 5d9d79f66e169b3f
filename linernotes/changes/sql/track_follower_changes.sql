-- uses: track_followers, merged_tracks, merged_track_artists, merged_artists
WITH refreshed AS (
    SELECT TrackId, TrackName, track.Popularity, Energy, Danceability, coalesce(sum(Followers), 0)::BIGINT AS Followers
    FROM merged_tracks track
    LEFT JOIN (merged_track_artists JOIN merged_artists USING (ArtistId)) USING (TrackId)
    GROUP BY ALL
)
SELECT 'removed' AS action, * FROM (FROM track_followers EXCEPT FROM refreshed)
UNION ALL
SELECT 'added', * FROM (FROM refreshed EXCEPT FROM track_followers)
