"""Data sources and sinks: input tables, CSV exports, published outputs and saved models."""
