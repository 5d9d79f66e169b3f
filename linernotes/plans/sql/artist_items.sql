-- uses: kept_artists
SELECT record_no, ArtistId, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item
FROM kept_artists
WHERE outcome = 'stored'
