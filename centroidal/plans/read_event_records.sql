-- Every export line split on tabs, trailing empty fields kept.
SELECT file_name, line_no, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
    string_split(line, chr(9)) AS fields
FROM event_lines
