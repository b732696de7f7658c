"""End-to-end report plans and the batch jobs that write them."""
