-- Name and age text fields of comma-delimited lines (DuckDB).
SELECT CASE WHEN contains(line, ',') THEN split_part(line, ',', 1) ELSE line END AS name,
       CASE WHEN contains(line, ',') THEN trim(split_part(line, ',', 2), ' ') END AS age
FROM roster_lines
