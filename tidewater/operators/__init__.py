"""Reusable DataFrame steps: workspaces, table writes and maintenance, model training and scoring."""
