"""Statistical models of publishers and programs. Features, training and scoring all run on Spark."""
