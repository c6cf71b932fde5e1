"""Data sources and sinks: table schemas, readers, published stores and scratch storage."""
