"""Column expressions: payload codecs, time conversion and exact money."""
