"""Sources and sinks: tables, CSV files, archives, listing pages, downloads, result shards."""
