"""Input schemas and readers, validation and ingest, and result sinks."""
