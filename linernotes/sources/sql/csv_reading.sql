-- Each file of {records} with its `lines`, each a list of unquoted cells, the header first. Null if badly quoted.
SELECT
    file_id,
    csv_text,
    CASE WHEN regexp_full_match(csv_text, '("([^"]|"")*"|[^",\r\n]*)((,|\r?\n)("([^"]|"")*"|[^",\r\n]*))*') THEN [
        [if(starts_with(c, '"'), replace(substr(c, 2, length(c) - 2), '""', '"'), c)
            FOR c IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\r\n]*)(,|\r?\n)', 1)]
        FOR line IN regexp_extract_all(
            csv_text || if(ends_with(csv_text, chr(10)), '', chr(10)), '("[^"]*"|[^"\n])*\n'
        )
    ] END AS lines
FROM {records}
