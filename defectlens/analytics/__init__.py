"""Reports on complaints and recalls for safety analysts."""
