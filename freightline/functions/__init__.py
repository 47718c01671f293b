"""Column-level helpers: decoding, typing, rounding and path parsing."""
