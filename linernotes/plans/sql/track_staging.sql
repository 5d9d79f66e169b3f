-- Each record of {records} with its stored columns, its credited `items`, its `faults` and its `outcome`.
WITH cells AS (
    SELECT
        r AS raw,
        rtrim(coalesce(id, ''), ' ') AS TrackId,
        coalesce(name, '') AS TrackName,
        [coalesce(c, '') FOR c IN [popularity, duration_ms, explicit, key, mode, time_signature]] AS integer_cells,
        [coalesce(c, '') FOR c IN
            [energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo, danceability]
        ] AS number_cells,
        [nullif(regexp_extract(c, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1), '') FOR c IN integer_cells] AS integers,
        [CAST(nullif(regexp_extract(
            c, '^[\t-\r\pZ\x{FEFF}]*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))', 1
        ), '') AS VARCHAR) FOR c IN number_cells] AS number_texts,
        [TRY_CAST(c AS DOUBLE) FOR c IN number_texts] AS numbers,
        string_split(coalesce(release_date, ''), '-') AS date_pieces,
        [regexp_extract(c, '^[\t-\r\pZ\x{FEFF}]*([0-9]+)[\t-\r\pZ\x{FEFF}]*$', 1) FOR c IN date_pieces] AS date_digits,
        [regexp_replace(c, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g')
            FOR c IN string_split(regexp_replace(coalesce(id_artists, ''), '[\[\]'']', '', 'g'), ',')] AS items
    FROM {records} r
),
checked AS (
    SELECT *, list_filter(
        [
            {column_name: 'TrackId', reason: if(length(TrackId) > 22, 'too_long', NULL), raw_value: raw.id},
            {column_name: 'TrackName', reason: if(length(TrackName) > 2000, 'too_long', NULL), raw_value: TrackName}
        ] || [{
            column_name: ['Popularity', 'DurationMS', 'Explicit', 'Key', 'Mode', 'TimeSignature'][i],
            reason: CASE
                WHEN integers[i] IS NULL THEN 'unparsable'
                WHEN TRY_CAST(integers[i] AS BIGINT) IS NULL THEN 'out_of_range'
                WHEN TRY_CAST(integers[i] AS INTEGER) IS NULL AND i <> 2 THEN 'out_of_range'
            END,
            raw_value: integer_cells[i]
        } FOR i IN range(1, 7)] || [{
            column_name: [
                'Energy', 'Loudness', 'Speechiness', 'Acousticness', 'Instrumentalness', 'Liveness', 'Valence', 'Tempo'
            ][i],
            reason: CASE
                WHEN number_texts[i] IS NULL THEN 'unparsable'
                WHEN NOT coalesce(abs(numbers[i]) < 1e8, false) THEN 'out_of_range'
            END,
            raw_value: number_cells[i]
        } FOR i IN range(1, 9)] || [{
            column_name: ['ReleaseYear', 'ReleaseMonth', 'ReleaseDay'][i],
            reason: CASE
                WHEN date_digits[i] = '' THEN 'unparsable'
                WHEN date_digits[i] IS NOT NULL AND TRY_CAST(date_digits[i] AS SMALLINT) IS NULL THEN 'out_of_range'
            END,
            raw_value: coalesce(raw.release_date, '')
        } FOR i IN range(1, 4)],
        lambda fault: fault.reason IS NOT NULL
    ) AS faults,
    [TRY_CAST(CAST(if(abs(x) < 1e-11, 0, x) AS VARCHAR) AS DECIMAL(18, 10)) FOR x IN numbers] AS features
    FROM cells
)
SELECT
    TrackId,
    TrackName,
    TRY_CAST(integers[1] AS INTEGER) AS Popularity,
    TRY_CAST(integers[2] AS BIGINT) AS DurationMS,
    TRY_CAST(integers[3] AS INTEGER) AS Explicit,
    TRY_CAST(date_digits[1] AS SMALLINT) AS ReleaseYear,
    TRY_CAST(date_digits[2] AS SMALLINT) AS ReleaseMonth,
    TRY_CAST(date_digits[3] AS SMALLINT) AS ReleaseDay,
    CASE WHEN numbers[9] > 0.6 THEN 'High' WHEN numbers[9] >= 0.5 THEN 'Medium' ELSE 'Low' END AS Danceability,
    features[1]::DOUBLE AS Energy,
    TRY_CAST(integers[4] AS INTEGER) AS Key,
    features[2]::DOUBLE AS Loudness,
    TRY_CAST(integers[5] AS INTEGER) AS Mode,
    features[3]::DOUBLE AS Speechiness,
    features[4]::DOUBLE AS Acousticness,
    features[5]::DOUBLE AS Instrumentalness,
    features[6]::DOUBLE AS Liveness,
    features[7]::DOUBLE AS Valence,
    features[8]::DOUBLE AS Tempo,
    TRY_CAST(integers[6] AS INTEGER) AS TimeSignature,
    raw,
    items,
    faults,
    CASE
        WHEN TrackName = '' THEN 'unnamed'
        WHEN TRY_CAST(integers[2] AS DOUBLE) < 60000 THEN 'too_short'
        WHEN len(faults) > 0 THEN 'rejected'
        ELSE 'stored'
    END AS outcome
FROM checked
