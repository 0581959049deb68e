"""Reading the marketplace tables and uploaded catalogue files; writing stored tables."""
