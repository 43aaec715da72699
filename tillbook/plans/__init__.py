"""Batch jobs that write output: daily consolidation, reruns, corrections and table loads."""
