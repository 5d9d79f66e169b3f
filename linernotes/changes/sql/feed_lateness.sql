WITH sent AS (
    SELECT
        dataset, message_id, coalesce(id, '') AS id, epoch_us(changed_at) AS changed, epoch_us(arrived_at) AS arrived,
        count(*) AS copies
    FROM (
        SELECT 'tracks' AS dataset, * FROM track_feed
        UNION ALL BY NAME
        SELECT 'artists' AS dataset, * FROM artist_feed
    )
    GROUP BY ALL
)
SELECT
    dataset,
    make_timestamp(changed)::DATE AS change_date,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS extra_copies,
    count(*) FILTER (arrived - changed > 3600e6) AS late,
    count(*) FILTER (EXISTS (
        FROM sent other
        WHERE other.dataset = m.dataset AND other.id = m.id AND other.changed > m.changed AND other.arrived < m.arrived
    )) AS overtaken,
    max(arrived - changed) / 1e6 AS max_lag_seconds
FROM sent m
GROUP BY dataset, change_date
