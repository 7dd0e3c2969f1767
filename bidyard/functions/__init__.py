"""Generic column expressions and DataFrame utilities with no auction or sales logic."""
