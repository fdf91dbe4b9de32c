"""Data-quality checks. Each takes a session and the folder of a warehouse or of a raw export."""
