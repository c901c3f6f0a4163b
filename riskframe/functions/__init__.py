"""Column-level helpers: schema selection, hashed draws, safe arithmetic."""
