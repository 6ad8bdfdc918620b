"""Column expressions: lookup keys and tokens, UTC time helpers, decode-response parsing."""
