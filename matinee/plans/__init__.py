"""Analytics logic, implemented as DataFrame transformations."""
