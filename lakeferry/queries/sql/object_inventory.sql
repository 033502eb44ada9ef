SELECT config_id, object_key, size_bytes
FROM configs JOIN objects ON starts_with(object_key, key_lead || coalesce(list_prefix, ''))
