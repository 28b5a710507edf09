"""Column expressions used by the operators: payload decoding, time buckets
and the text forms results are published in."""
