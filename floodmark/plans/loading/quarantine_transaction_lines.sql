-- uses: validated_lines
SELECT line_id, file_name, reason, body FROM validated_lines WHERE reason IS NOT NULL
