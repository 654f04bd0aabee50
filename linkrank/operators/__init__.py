"""Graph, ranking, registry, merge and sketch operators over DataFrames."""
