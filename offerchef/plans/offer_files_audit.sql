SELECT file_path,
       coalesce(refusal, if(count(line_no) = 0, 'empty', 'ok')) AS verdict,
       count(line_no) AS n_lines,
       count(*) FILTER (line = '') AS n_blank,
       count(*) FILTER (NOT is_well_formed) AS n_malformed,
       count(*) FILTER (len(fields) <> len(titles)) AS n_ragged
FROM offer_files
LEFT JOIN (SELECT * FROM file_lines WHERE NOT is_header) USING (file_path)
GROUP BY file_path, refusal
