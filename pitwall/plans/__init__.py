"""Jobs: each reads a dataset folder and returns one result DataFrame."""
