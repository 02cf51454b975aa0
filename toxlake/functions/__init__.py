"""Column expressions: missing-value rules, hashing, JSON mining, literal decoding."""
