"""Storage I/O: source tables, targets, scratch space and SQL files."""
