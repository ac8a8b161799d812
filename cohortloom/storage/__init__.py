"""Storage layer: scratch folders, named output files and mutable tables."""
