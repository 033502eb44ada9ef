"""Column expressions for names, paths, globs, JSON, timestamps and storage access."""
