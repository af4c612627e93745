"""Sources and sinks: raw race tables, the landing folder, curated storage."""
