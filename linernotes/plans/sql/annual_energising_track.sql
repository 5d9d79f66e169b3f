-- uses: stored_tracks
SELECT first(TrackName ORDER BY Energy DESC, TrackId, TrackName) AS TrackName, ReleaseYear, max(Energy) AS Energy
FROM stored_tracks
GROUP BY ReleaseYear
