"""I/O for tables, CSV exports, message topics and the shared working directory."""
