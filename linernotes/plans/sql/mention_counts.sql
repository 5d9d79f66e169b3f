-- uses: kept_tracks
SELECT artist_id, count(*) AS mentions, count(DISTINCT record_no) AS records
FROM (SELECT record_no, unnest(items) AS artist_id FROM kept_tracks)
GROUP BY artist_id
