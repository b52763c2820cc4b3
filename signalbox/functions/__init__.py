"""Column expressions for payload formats, UTC time arithmetic and scalar values."""
