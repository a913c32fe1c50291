"""Table definitions and the readers and writers that use them."""
