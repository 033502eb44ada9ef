SELECT url, from_run, error_type, detail FROM responses WHERE error_type IS NOT NULL
