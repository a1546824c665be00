"""Settlement pipeline steps, implemented as DataFrame transformations."""
