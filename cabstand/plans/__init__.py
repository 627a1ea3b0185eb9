"""Jobs that modify a warehouse. Each is idempotent and safe to restart after an interruption."""
