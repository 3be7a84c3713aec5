"""I/O for source data, uploads, published tables and state persisted between runs."""
