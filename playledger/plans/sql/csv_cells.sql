-- Every data line of the files that aren't refused, cut into unquoted cells. For each cell, the
-- other lists hold its value as a timestamp, a number and a boolean, or null if it isn't one.
-- uses: csv_lines, schema_drift_check
WITH cut AS (
    SELECT l.*, string_split(h.line_text, ',') AS header,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(l.line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS texts
    FROM csv_lines l
    JOIN csv_lines h USING (feed, event_date, file_name)
    JOIN schema_drift_check USING (feed, event_date, file_name)
    WHERE compatible AND h.line_no = 1 AND l.line_no > 1 AND l.line_text <> ''
)
SELECT *,
       [if(regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(cell, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
               - coalesce(try_cast(regexp_extract(cell, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
               + coalesce(try_cast(regexp_extract(cell, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s'),
           NULL)
        FOR cell IN texts] AS times,
       [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'),
           try_cast(cell AS DOUBLE), NULL)
        FOR cell IN texts] AS numbers,
       [CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END
        FOR cell IN texts] AS flags
FROM cut
