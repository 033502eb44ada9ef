"""Structured Streaming versions of the batch jobs, and real-time monitoring of their logs."""
