"""Load threshold prices from sheets with date headers into an append-only, effective-dated history."""
