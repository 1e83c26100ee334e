(CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END)
