-- uses: latest_tracks, stored_tracks
SELECT *
FROM latest_tracks
JOIN (SELECT TrackId, count(*) AS copies, count(DISTINCT t) AS versions FROM stored_tracks t GROUP BY TrackId)
    USING (TrackId)
