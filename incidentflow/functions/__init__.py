"""Column expressions: text repair, JSON decoding, batch time and status matching."""
