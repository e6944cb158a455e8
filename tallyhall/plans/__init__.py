"""Payment analysis logic, implemented as DataFrame transformations."""
