"""Step-by-step views of the consolidation job, for tracing a published metric to its inputs.

The job itself fuses most of these steps. Each view reuses the job's operators and runs over
full tables. Views that write use a scratch directory unless an output directory is given.
"""
