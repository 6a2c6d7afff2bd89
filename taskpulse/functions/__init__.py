"""Column expressions: payload decoding, change times, keys and counts."""
