"""Named result tables over a data folder, and the batch jobs that write them."""
