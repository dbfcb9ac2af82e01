"""Column expressions: payload parsing, UTF-8 decoding, UTC marks and labels, path templating."""
