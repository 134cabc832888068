"""I/O for declared tables, export folders, published versions and scratch storage."""
