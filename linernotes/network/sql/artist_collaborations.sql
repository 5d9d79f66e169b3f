-- uses: network_links, network_artists
SELECT
    a.artist_id AS artist_a,
    b.artist_id AS artist_b,
    shared_tracks,
    first_year,
    last_year,
    shared_tracks / (a.tracks + b.tracks - shared_tracks) AS overlap
FROM network_links link
JOIN network_artists a ON a.artist_id = link.artist_id
JOIN network_artists b ON b.artist_id = link.partner_id
WHERE a.artist_id < b.artist_id
