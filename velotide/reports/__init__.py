"""Reports: pure functions that transform stored tables or raw payloads into a result DataFrame."""
