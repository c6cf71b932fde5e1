"""Streaming jobs that update tables incrementally as fact files arrive.

Each job ingests the available files, publishes its table and stops. Rerunning it against the
same target, on any schedule, resumes from the checkpoint and processes the new files.
"""
