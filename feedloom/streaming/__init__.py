"""Restartable streaming jobs that update tables incrementally as feedback arrives."""
