"""Jobs: each reads the lake's input tables from a folder and returns its result DataFrame."""
