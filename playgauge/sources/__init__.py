"""Data I/O: schema definitions, raw uploads, persisted tables and committed output."""
