-- Per export file: header names, required columns, data lines and malformed lines.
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
SELECT h.file_name, h.header,
       list_has_all(h.header, ['user_id', 'step_name', 'timestamp']) AS has_required,
       CAST(count(d.line_no) AS BIGINT) AS data_lines, CAST(count(d.reason) AS BIGINT) AS bad_lines
FROM hdrs h LEFT JOIN d ON d.file_name = h.file_name
GROUP BY h.file_name, h.header
