"""Column expressions: tokenizers, line parsers, row-wise functions and window assignment."""
