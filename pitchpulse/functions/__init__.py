"""Column builders shared by the jobs: rounding, match keys, tag parsing, windows."""
