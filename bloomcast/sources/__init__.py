"""Table readers with declared schemas, lab-result ingestion and sinks."""
