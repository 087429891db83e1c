"""Column expressions shared by the jobs: geography, dates, text normalization and row fingerprints."""
