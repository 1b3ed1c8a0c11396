"""Jobs: each reads the stored tables from a folder and returns or writes its result."""
