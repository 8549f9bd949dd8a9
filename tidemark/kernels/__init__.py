"""NumPy helpers that run inside Spark tasks on bounded-size inputs: a daily series, a block or a summary."""
