-- uses: kept_tracks, credited_ids, kept_artists
SELECT
    (SELECT count(*) FROM kept_tracks) AS tracks,
    (SELECT count(*) FROM credited_ids) AS distinct_artist_ids,
    (SELECT count(*) FROM kept_artists) AS artists
