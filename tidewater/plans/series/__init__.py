"""Analytics over daily cumulative counters per place: totals, thresholds, growth, gaps and corrections."""
