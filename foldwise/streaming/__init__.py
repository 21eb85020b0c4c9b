"""Streaming jobs that incrementally update tables and models.

Each run processes all available input and then stops. The next run with the same output directory resumes
from the checkpoint, so scheduled runs and restarts after a failure work the same way.
"""
