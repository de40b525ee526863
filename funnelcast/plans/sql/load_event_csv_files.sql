-- Good export lines as typed events, taken by each file's own header.
WITH hdr AS (
    SELECT file_name,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS header_line
    FROM raw_event_lines WHERE line_no = 1
),
hdrs AS (SELECT file_name, header_line, string_split(header_line, ',') AS header FROM hdr),
d AS (
    SELECT l.file_name, l.line_no, l.line, h.header, h.header_line,
           CASE WHEN l.line = '' THEN 'empty_line'
                WHEN NOT regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') THEN 'unclosed_quote'
                WHEN (CASE WHEN starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END) = h.header_line
                     THEN 'repeated_header'
                WHEN length(regexp_replace(l.line, '"(?:[^"]|"")*"', 'Q', 'g'))
                     - length(replace(regexp_replace(l.line, '"(?:[^"]|"")*"', 'Q', 'g'), ',', '')) + 1 <> len(h.header)
                     THEN 'field_count' END AS reason,
           regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
    FROM raw_event_lines l JOIN hdrs h ON h.file_name = l.file_name
    WHERE l.line_no <> 1
),
g AS (SELECT * FROM d WHERE reason IS NULL)
SELECT file_name, line_no, user_id, step_name, timestamp, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time,
       device, acquisition_source, country_code,
       CASE WHEN regexp_full_match(signup_week, '[+-]?\d+') THEN TRY_CAST(signup_week AS INTEGER) END AS signup_week
FROM (SELECT file_name, line_no,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'user_id')], '"') AND ends_with(fields[list_position(header, 'user_id')], '"') AND length(fields[list_position(header, 'user_id')]) >= 2 THEN replace(substr(fields[list_position(header, 'user_id')], 2, length(fields[list_position(header, 'user_id')]) - 2), '""', '"') ELSE fields[list_position(header, 'user_id')] END, '') AS user_id,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'step_name')], '"') AND ends_with(fields[list_position(header, 'step_name')], '"') AND length(fields[list_position(header, 'step_name')]) >= 2 THEN replace(substr(fields[list_position(header, 'step_name')], 2, length(fields[list_position(header, 'step_name')]) - 2), '""', '"') ELSE fields[list_position(header, 'step_name')] END, '') AS step_name,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'timestamp')], '"') AND ends_with(fields[list_position(header, 'timestamp')], '"') AND length(fields[list_position(header, 'timestamp')]) >= 2 THEN replace(substr(fields[list_position(header, 'timestamp')], 2, length(fields[list_position(header, 'timestamp')]) - 2), '""', '"') ELSE fields[list_position(header, 'timestamp')] END, '') AS timestamp,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'device')], '"') AND ends_with(fields[list_position(header, 'device')], '"') AND length(fields[list_position(header, 'device')]) >= 2 THEN replace(substr(fields[list_position(header, 'device')], 2, length(fields[list_position(header, 'device')]) - 2), '""', '"') ELSE fields[list_position(header, 'device')] END, '') AS device,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'acquisition_source')], '"') AND ends_with(fields[list_position(header, 'acquisition_source')], '"') AND length(fields[list_position(header, 'acquisition_source')]) >= 2 THEN replace(substr(fields[list_position(header, 'acquisition_source')], 2, length(fields[list_position(header, 'acquisition_source')]) - 2), '""', '"') ELSE fields[list_position(header, 'acquisition_source')] END, '') AS acquisition_source,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'country_code')], '"') AND ends_with(fields[list_position(header, 'country_code')], '"') AND length(fields[list_position(header, 'country_code')]) >= 2 THEN replace(substr(fields[list_position(header, 'country_code')], 2, length(fields[list_position(header, 'country_code')]) - 2), '""', '"') ELSE fields[list_position(header, 'country_code')] END, '') AS country_code,
       NULLIF(CASE WHEN starts_with(fields[list_position(header, 'signup_week')], '"') AND ends_with(fields[list_position(header, 'signup_week')], '"') AND length(fields[list_position(header, 'signup_week')]) >= 2 THEN replace(substr(fields[list_position(header, 'signup_week')], 2, length(fields[list_position(header, 'signup_week')]) - 2), '""', '"') ELSE fields[list_position(header, 'signup_week')] END, '') AS signup_week
      FROM g)
