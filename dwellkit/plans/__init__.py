"""End-to-end jobs: the analysis chain and the monthly products."""
