SELECT file_path, line_no, line_text, coalesce(refusal, 'malformed_line') AS reason
FROM file_lines
JOIN offer_files USING (file_path)
WHERE refusal IS NOT NULL OR NOT is_well_formed
