"""Taxi trip training tables, distance and time features, fare regressors, summaries and audits."""
