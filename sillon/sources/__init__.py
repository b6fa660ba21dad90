"""Sources and sinks: declared schemas, raw readers, payload ingest, table writers."""
