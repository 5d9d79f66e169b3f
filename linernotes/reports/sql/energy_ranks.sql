-- uses: kept_tracks
SELECT
    ReleaseYear,
    row_number() OVER (PARTITION BY ReleaseYear ORDER BY Energy DESC, record_no) AS PosId,
    TrackId,
    TrackName,
    Energy
FROM kept_tracks
WHERE outcome = 'stored'
