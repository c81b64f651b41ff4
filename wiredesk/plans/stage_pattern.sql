-- uses: stage_list
SELECT file_path, size_bytes FROM stage_list WHERE matches_pattern
