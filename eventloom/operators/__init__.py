"""DataFrame -> DataFrame transforms. None of them does I/O or reads the clock."""
