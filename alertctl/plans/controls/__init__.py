"""Business-facing control tables and their supporting samples."""
