"""Business logic implemented as DataFrame transformations."""
