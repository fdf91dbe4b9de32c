"""I/O for exports, the staging folder, stored tables and scratch space."""
