"""Data sources and sinks: input tables, CSV exports, published tables and saved models."""
