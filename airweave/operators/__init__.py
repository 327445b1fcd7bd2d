"""DataFrame-to-DataFrame transforms, free of I/O and of the clock."""
