"""Reports and models for music listening behavior."""
