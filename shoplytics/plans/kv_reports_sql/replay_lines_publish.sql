-- Non-empty text lines to replay, once each (DuckDB).
SELECT file_name, line_no, 1 AS copy, line AS value FROM replay_lines WHERE length(line) > 0
