"""Jobs that read tables from a folder, run the operators and publish outputs."""
