"""Jobs that take stored tables from one consistent state to the next."""
