"""Structured Streaming versions of the incremental jobs.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, commits its progress to a checkpoint folder and stops.  Run it again
(on a schedule, or after a crash) and it resumes from the checkpoint, so each
input is processed exactly once and the final result is the same however the
runs are cut.
"""
