-- uses: artist_follower_history
WITH gains AS (
    SELECT
        date_trunc('week', make_timestamp(epoch_us(later.valid_from)))::DATE AS week_start,
        later.artist_id,
        sum(later.followers::BIGINT - earlier.followers)::BIGINT AS gain
    FROM artist_follower_history later
    JOIN artist_follower_history earlier ON earlier.artist_id = later.artist_id AND earlier.valid_to = later.valid_from
    GROUP BY ALL
)
SELECT week_start, (row_number() OVER weekly)::INTEGER AS place, artist_id, gain
FROM gains
WHERE gain > 0
WINDOW weekly AS (PARTITION BY week_start ORDER BY gain DESC, artist_id)
QUALIFY place <= 10
