"""NumPy helpers that operate on a batch of points within a task or on a model-sized matrix."""
