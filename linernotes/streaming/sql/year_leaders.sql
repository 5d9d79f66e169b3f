-- uses: merged_tracks
SELECT
    first(TrackName ORDER BY Energy DESC, TrackId, TrackName) AS TrackName,
    ReleaseYear,
    max(Energy) AS Energy,
    count(*) AS track_rows
FROM merged_tracks
GROUP BY ReleaseYear
