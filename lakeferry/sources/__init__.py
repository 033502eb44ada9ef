"""Connectors: folders, object stores, origins, versioned tables and logs."""
