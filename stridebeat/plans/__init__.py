"""End-to-end jobs. Each is a plain function that any scheduler can run and safely retry."""
