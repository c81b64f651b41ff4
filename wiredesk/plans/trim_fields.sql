-- uses: staged_fields
SELECT file_path, field_no, raw, value FROM staged_fields WHERE raw <> trim(raw, ' ' || chr(9))
