"""Column expressions: text cleaning, pair distances, tree evaluation, hashing."""
