"""Named jobs: each takes (spark, base folder of tables) and returns a DataFrame."""
