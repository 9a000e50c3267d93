"""Generic DataFrame operators that take column names and contain no domain-specific logic."""
