-- uses: stored_tracks
SELECT
    ReleaseYear::INTEGER AS release_year,
    CASE
        WHEN ReleaseYear NOT BETWEEN 1 AND 9999 THEN 'bad_year'
        WHEN ReleaseMonth IS NULL THEN 'year_only'
        WHEN ReleaseMonth NOT BETWEEN 1 AND 12 THEN 'bad_month'
        WHEN ReleaseDay IS NULL THEN 'year_month'
        WHEN try(make_date(ReleaseYear, ReleaseMonth, ReleaseDay)) IS NULL THEN 'bad_day'
        ELSE 'complete'
    END AS status,
    count(*) AS track_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS share
FROM stored_tracks
GROUP BY release_year, status
