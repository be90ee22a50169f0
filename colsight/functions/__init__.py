"""Column expressions: text cleaning, type inference, patterns, similarity and routing."""
