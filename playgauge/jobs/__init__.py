"""Restartable batch jobs that read a directory of tables and write to an output directory."""
