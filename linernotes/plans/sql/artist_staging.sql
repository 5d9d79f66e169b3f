-- Each record of {records} with its stored columns, its genres as `items`, its `faults` and its `outcome`.
WITH cells AS (
    SELECT
        r AS raw,
        coalesce(id, '') AS ArtistId,
        coalesce(name, '') AS ArtistName,
        [TRY_CAST(coalesce(nullif(regexp_extract(c, '^[\t-\r\pZ\x{FEFF}]*([+-]?[0-9]+)', 1), ''), '0') AS INTEGER)
            FOR c IN [followers, popularity]] AS integers,
        CASE
            WHEN regexp_full_match(genres, '\[ *((''[^'']*''|"[^"]*") *(, *(''[^'']*''|"[^"]*") *)*)?\]')
            THEN [substr(c, 2, length(c) - 2) FOR c IN regexp_extract_all(genres, '''[^'']*''|"[^"]*"')]
            ELSE string_split(regexp_replace(regexp_replace(coalesce(genres, ''), '\[', ''), '\]', ''), ' ')
        END AS pieces
    FROM {records} r
)
SELECT
    ArtistId,
    ArtistName,
    integers[1] AS Followers,
    integers[2] AS Popularity,
    raw,
    list_filter(
        [regexp_replace(c, '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g') FOR c IN pieces], lambda c: c <> ''
    ) AS items,
    list_filter([
        {column_name: 'ArtistId', reason: if(length(ArtistId) > 22, 'too_long', NULL), raw_value: ArtistId},
        {column_name: 'ArtistName', reason: if(length(ArtistName) > 500, 'too_long', NULL), raw_value: ArtistName},
        {column_name: 'Followers', reason: if(integers[1] IS NULL, 'out_of_range', NULL), raw_value: raw.followers},
        {column_name: 'Popularity', reason: if(integers[2] IS NULL, 'out_of_range', NULL), raw_value: raw.popularity}
    ], lambda fault: fault.reason IS NOT NULL) AS faults,
    if(len(faults) > 0, 'rejected', 'stored') AS outcome
FROM cells
