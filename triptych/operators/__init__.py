"""DataFrame operators: grid proximity search, stock statistics and graph algorithms."""
