"""Reading the raw feeds and lookups, and publishing versioned tables."""
