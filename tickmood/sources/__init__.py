"""Sources and sinks: raw feed files, CSV files, topics, the archive and the tables that jobs maintain."""
