SELECT config_id, rel_path FROM included
