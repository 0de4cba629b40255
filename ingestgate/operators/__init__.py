"""DataFrame operators: each takes and returns a DataFrame and works on batch and streaming input."""
