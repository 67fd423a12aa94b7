"""End-to-end jobs that read input paths, run the operators and models, and save the results."""
