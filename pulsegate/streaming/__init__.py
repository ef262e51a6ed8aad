"""Structured Streaming jobs.

Each job ingests new files from its input tables and incrementally updates an output table. By
default it processes all available data, stops and returns that table; rerunning it with the same
output directory resumes where it left off. If `TriggerOptions` sets an interval, it keeps running.

The jobs never drop late or duplicate rows, regardless of delay, so none uses a watermark.
"""
