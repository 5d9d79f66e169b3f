-- uses: artist_messages
WITH moments AS (
    SELECT *, if(outcome = 'stored', [Followers, Popularity], NULL) AS state
    FROM artist_messages
    WHERE ArtistId <> '' AND outcome <> 'rejected'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY ArtistId, changed_at)
),
turns AS (FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ArtistId ORDER BY changed_at))
SELECT
    ArtistId AS artist_id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY ArtistId ORDER BY changed_at) AS valid_to,
    Followers AS followers,
    Popularity AS popularity
FROM turns
QUALIFY outcome = 'stored'
