"""Entity mentions, daily entity activity, co-occurrence, and exact and near duplicate articles."""
