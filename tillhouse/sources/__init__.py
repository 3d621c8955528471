"""Reading the raw sources, and storing and publishing results."""
