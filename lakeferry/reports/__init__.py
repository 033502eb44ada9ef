"""Read-only analyses of inventories, ledgers, logs and trips."""
