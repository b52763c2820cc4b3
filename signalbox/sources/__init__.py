"""Data sources and sinks: tables, topics, CSV files and databases."""
