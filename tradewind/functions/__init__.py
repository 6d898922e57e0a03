"""Column expressions: message decoding and encoding, time helpers, labels."""
