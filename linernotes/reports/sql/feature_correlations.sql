-- uses: latest_tracks
WITH ranked AS (
    SELECT
        TrackId,
        measure,
        value,
        rank() OVER (PARTITION BY measure ORDER BY value) + count(*) OVER (PARTITION BY measure, value) / 2 AS position
    FROM latest_tracks UNPIVOT (value FOR measure IN (
        Acousticness, Energy, Instrumentalness, Liveness, Loudness, Popularity, Speechiness, Tempo, Valence
    ))
    UNION ALL
    SELECT NULL, unnest([
        'Acousticness', 'Energy', 'Instrumentalness', 'Liveness', 'Loudness', 'Popularity', 'Speechiness', 'Tempo',
        'Valence'
    ]), NULL, NULL
)
SELECT
    a.measure AS measure_a,
    b.measure AS measure_b,
    nullif(corr(a.value, b.value), 'nan') AS pearson,
    nullif(corr(a.position, b.position), 'nan') AS spearman
FROM ranked a JOIN ranked b ON a.TrackId IS NOT DISTINCT FROM b.TrackId AND a.measure < b.measure
GROUP BY ALL
