"""Generic DataFrame operators for record linkage and property graphs."""
