"""Jobs over a data folder: each runner reads the tables it needs and returns one report."""
