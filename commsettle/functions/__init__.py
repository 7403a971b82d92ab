"""Column helpers and reusable DataFrame building blocks."""
