"""Generic DataFrame transformations with no registry-specific logic."""
