-- uses: kept_artists
SELECT unnest(raw) FROM kept_artists
