"""Table, raw JSON and API-response sources and sinks."""
