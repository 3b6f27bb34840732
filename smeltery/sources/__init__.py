"""Data sources and sinks: files, the warehouse, the HTTP feed and JDBC."""
