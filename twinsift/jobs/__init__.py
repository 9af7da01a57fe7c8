"""End-to-end jobs that read an input, run the operators, write named outputs to a directory, and log a summary."""
