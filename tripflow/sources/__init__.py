"""Scans and sinks: Parquet, CSV, JDBC, catalog tables and load modes, files, generated rows and topics."""
