"""Reports and models built on trainer and phone sensor readings."""
