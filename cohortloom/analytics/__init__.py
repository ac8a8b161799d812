"""Additional analyses beyond the six standard reports. All take cleaned order lines as input."""
