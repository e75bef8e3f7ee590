"""Sources and sinks: landing tables, CSV files and warehouse layer tables."""
