"""Partitioned copies with retention, partition expiry, struct backfills, audits and manifest-driven copies."""
