"""Heart-risk screening on Spark: ingest, validate, train, evaluate, serve and monitor."""

__version__ = "0.1.0"
