"""Column expressions: the access log line format, the day parser, and run-argument checks."""
