"""Rail network jobs: stop ingestion and the stations and lines derived from stops."""
