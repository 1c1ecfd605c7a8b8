"""DataFrame -> DataFrame transforms of the click log."""
