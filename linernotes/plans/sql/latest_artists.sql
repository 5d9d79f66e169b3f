-- uses: kept_artists
SELECT ArtistId, ArtistName, Followers, Popularity
FROM kept_artists
WHERE outcome = 'stored'
QUALIFY record_no = max(record_no) OVER (PARTITION BY ArtistId)
