"""DataFrame operators of the analysis, one module per stage."""
