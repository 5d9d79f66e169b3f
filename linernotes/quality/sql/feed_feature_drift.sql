-- uses: stored_tracks, added_tracks
WITH placed AS (
    SELECT *, least(greatest(floor(CASE feature
        WHEN 'Loudness' THEN (value + 60) / 7 WHEN 'Tempo' THEN value / 30 ELSE (value::DECIMAL(28, 10) * 10)::DOUBLE
    END), 0), 9) AS bin
    FROM (SELECT false AS is_new, * FROM stored_tracks UNION ALL SELECT true, * FROM added_tracks)
    UNPIVOT (value FOR feature IN (
        Energy, Loudness, Speechiness, Acousticness, Instrumentalness, Liveness, Valence, Tempo
    ))
),
shares AS (
    SELECT feature, was / sum(was) OVER (PARTITION BY feature) AS p, now / sum(now) OVER (PARTITION BY feature) AS q
    FROM (
        SELECT feature, count(*) FILTER (NOT is_new) + 0.5 AS was, count(*) FILTER (is_new) + 0.5 AS now
        FROM placed
        GROUP BY feature, bin
    )
)
FROM (
    SELECT feature, avg(value) FILTER (NOT is_new) AS stored_mean, avg(value) FILTER (is_new) AS new_mean
    FROM placed
    GROUP BY feature
)
JOIN (SELECT feature, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY feature) USING (feature)
