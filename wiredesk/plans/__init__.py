"""Jobs in the main pipeline: fetch, publish, load and report."""
