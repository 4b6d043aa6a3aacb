"""Sources and sinks: landed tables, text files, streams and append-only result tables."""
