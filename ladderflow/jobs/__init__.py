"""Batch jobs. Each takes its inputs and outputs as arguments and writes its results."""
