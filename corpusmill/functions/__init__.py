"""Column-to-column functions. None of them reads a table or causes a shuffle."""
