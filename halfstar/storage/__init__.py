"""Storage for intermediate tables and job outputs."""
