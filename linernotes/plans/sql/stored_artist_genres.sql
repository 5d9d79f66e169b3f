-- uses: artist_items
SELECT row_number() OVER (ORDER BY record_no, item_no) AS ArtistGenreRelId, ArtistId, item AS GenreName
FROM artist_items
WHERE length(item) <= 255
