-- uses: latest_tracks
WITH measures AS (
    SELECT
        TrackId AS track_id,
        unnest(['DurationMS', 'Loudness', 'Tempo']) AS measure,
        (ReleaseYear // 10 * 10)::INTEGER AS decade,
        unnest([DurationMS::DECIMAL(32, 10), Loudness::DECIMAL(32, 10), Tempo::DECIMAL(32, 10)]) AS value
    FROM latest_tracks
),
limits AS (
    SELECT
        decade,
        measure,
        list_sort(list(value))[(count(*) + 3) // 4] AS q1,
        list_sort(list(value))[(3 * count(*) + 3) // 4] AS q3
    FROM measures
    GROUP BY decade, measure
)
SELECT track_id, measure, decade, value::DOUBLE AS value, q1::DOUBLE AS q1, q3::DOUBLE AS q3
FROM measures JOIN limits USING (decade, measure)
WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
