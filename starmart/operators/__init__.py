"""DataFrame operators: calendar, keys, dimensions, fact loading, checks and reports."""
