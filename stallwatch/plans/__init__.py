"""Jobs that read and publish stored tables. Each is safe to interrupt at any point and rerun."""
