"""Structured Streaming jobs: the daily rollup, surge alerts, the JSON monitor, landing
the CSV topic, file ingestion, and the tap that lists rows dropped as late.

Every job takes its source stream and its sink locations from the caller and keeps its
own checkpoint, so a restart resumes offsets and state where the last run stopped.
"""
