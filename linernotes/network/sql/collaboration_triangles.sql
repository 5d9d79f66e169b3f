-- uses: network_links, network_artists
WITH rising AS (SELECT artist_id AS low, partner_id AS high FROM network_links WHERE artist_id < partner_id),
corners AS (
    SELECT unnest([ab.low, ab.high, bc.high]) AS corner
    FROM rising ab JOIN rising bc ON bc.low = ab.high JOIN rising ac ON ac.low = ab.low AND ac.high = bc.high
),
counts AS (
    SELECT
        artist_id,
        (SELECT count(*) FROM network_links WHERE partner_id = node.artist_id) AS collaborators,
        (SELECT count(*) FROM corners WHERE corner = node.artist_id) AS triangles
    FROM network_artists node
)
SELECT *, if(collaborators > 1, 2 * triangles / (collaborators * (collaborators - 1)), NULL) AS clustering FROM counts
