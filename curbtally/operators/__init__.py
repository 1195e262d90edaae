"""Domain-agnostic DataFrame operators designed to handle skewed keys."""
