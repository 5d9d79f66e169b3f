SELECT * FROM raw_tracks WHERE name <> ''
