"""Data sources and sinks: Parquet tables, landing directories and published reports."""
