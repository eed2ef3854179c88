"""Array kernels that each task runs on a single block. Imports are kept minimal so workers start quickly."""
