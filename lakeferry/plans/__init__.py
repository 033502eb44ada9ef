"""End-to-end jobs: each plans with joins, transfers files on executors, then saves its state."""
