"""Column expressions for untrusted text, exact money arithmetic, dates and CSV lines."""
