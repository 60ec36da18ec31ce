"""Small test cases with hand-computed results, covering ties, nulls, duplicates and boundary values."""
