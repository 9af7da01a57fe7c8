"""Column expressions: match keys, similarity scores, search signatures and the CSV dialect."""
