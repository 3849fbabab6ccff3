"""Column functions: labels, bands, time parsing and user-defined functions."""
