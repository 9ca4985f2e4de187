"""Jobs: each reads landing tables from a root folder and returns its result DataFrame."""
