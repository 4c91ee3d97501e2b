"""Jobs that store tables: bronze loads, silver refreshes, gold builds and ingest."""
