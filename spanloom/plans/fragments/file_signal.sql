nullif(regexp_extract(file_name, '(?:^|/)(traces|logs|metrics)\.json$', 1), '')
