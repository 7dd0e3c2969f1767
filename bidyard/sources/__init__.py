"""Reading input tables and raw files, and publishing results."""
