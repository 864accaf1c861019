"""Data sources and sinks: warehouse folders, message topics and the operational database."""
