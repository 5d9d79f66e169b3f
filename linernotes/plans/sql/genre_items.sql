-- uses: artist_staging(raw_artists)
SELECT raw.record_no, generate_subscripts(items, 1)::INTEGER AS item_no, ArtistId AS artist_id, unnest(items) AS genre
FROM artist_staging_of_raw_artists
