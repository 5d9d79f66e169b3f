-- uses: credits
SELECT ArtistId AS artist_id, count(*) AS tracks FROM credits GROUP BY ArtistId
