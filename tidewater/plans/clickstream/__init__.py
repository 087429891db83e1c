"""Clickstream labels, features, traffic summaries and return-purchase propensity models."""
