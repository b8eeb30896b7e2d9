"""Restartable batch jobs that populate each warehouse layer."""
