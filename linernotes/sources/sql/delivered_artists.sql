-- uses: delivered_records
SELECT file_id, c[1] AS id, c[2] AS followers, c[3] AS genres, c[4] AS name, c[5] AS popularity
FROM delivered_records
WHERE dataset = 'artists'
