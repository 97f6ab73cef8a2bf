"""DataFrame-to-DataFrame building blocks and reports."""
