-- uses: csv_lines
WITH files AS (
    SELECT feed, event_date, file_name,
           coalesce(string_split(max(line_text) FILTER (line_no = 1 AND line_text <> ''), ','), [])
               AS header,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM csv_lines GROUP BY ALL
), feeds(feed, declared) AS (VALUES
    ('watch', ['event_id', 'customer_id', 'content_id', 'session_id', 'event_ts', 'device',
               'watched_minutes', 'ingest_ts']),
    ('search', ['search_id', 'customer_id', 'query', 'result_content_id', 'clicked', 'search_ts',
                'device', 'ingest_ts'])
)
SELECT feed, event_date, file_name,
       coalesce(array_to_string([name FOR name IN declared IF name NOT IN header], ','), '')
           AS missing_fields,
       coalesce(array_to_string([name FOR name IN header IF name NOT IN declared], ','), '')
           AS extra_fields,
       CASE WHEN NOT list_has_all(header, declared) THEN 'missing_fields'
            WHEN header[1:8] <> declared THEN 'reordered'
            WHEN len(header) > 8 THEN 'additive'
            ELSE 'exact' END AS verdict,
       verdict IN ('additive', 'exact') AS compatible,
       data_lines
FROM files JOIN feeds USING (feed)
