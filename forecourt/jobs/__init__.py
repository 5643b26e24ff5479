"""Batch jobs. Each takes its inputs and an output folder, writes its results there and is safe to rerun."""
