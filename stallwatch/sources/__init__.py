"""Data sources and sinks: landed files, archived tables, stored tables and sheets."""
