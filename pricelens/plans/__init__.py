"""Plans: the pipeline's tables and reports composed from the operators, and the jobs that run them."""
