"""Incremental loads: determine the cursor (high-water mark), validate newer records, and load them into the target."""
