"""Message ingestion: decoding, validation, anomaly detection, publishing and auditing."""
