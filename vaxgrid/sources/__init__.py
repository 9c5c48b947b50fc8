"""Sources and sinks: table scans, the document store, messages, report files."""
