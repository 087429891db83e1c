"""Web event logs: JSON line loading with quarantine, raw archives, filtered branches and traffic summaries."""
