"""Column expressions: JSON field readers, time parsing and key derivation."""
