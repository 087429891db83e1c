"""Continuous versions of the ingestion jobs, built on Structured Streaming with file sinks and checkpoints."""

#: File sources skip files much older than the newest one they have seen; this age lets any late file in.
ANY_AGE = "36500d"
