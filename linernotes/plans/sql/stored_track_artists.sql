-- uses: track_items
SELECT row_number() OVER (ORDER BY record_no, item_no) AS TrackArtistRelId, TrackId, item AS ArtistId
FROM track_items
WHERE length(item) <= 22
