"""Column functions: character-class filters, JSON page parsing and URL helpers."""
