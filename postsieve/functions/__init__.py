"""Column -> Column functions; they run the same on batch and streaming frames."""
