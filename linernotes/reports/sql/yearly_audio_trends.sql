-- uses: latest_tracks
SELECT
    year.*,
    (SELECT avg(Energy) FROM latest_tracks WHERE ReleaseYear = release_year - 1) AS previous_energy,
    (SELECT avg(Energy) FROM latest_tracks WHERE ReleaseYear BETWEEN release_year - 4 AND release_year) AS energy_5y
FROM (
    SELECT
        ReleaseYear::INTEGER AS release_year,
        count(*) AS tracks,
        avg(Energy) AS mean_energy,
        avg(Loudness) AS mean_loudness,
        avg(Acousticness) AS mean_acousticness,
        median(DurationMS::DOUBLE) AS median_duration_ms
    FROM latest_tracks
    GROUP BY ALL
) year
