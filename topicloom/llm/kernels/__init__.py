"""The NumPy routines that tasks run on bounded batches of text."""
