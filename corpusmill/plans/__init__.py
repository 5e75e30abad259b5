"""Restartable jobs that chain sources and operators and save their results."""
