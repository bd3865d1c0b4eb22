"""Output storage with atomic writes, so readers never see partial results."""
