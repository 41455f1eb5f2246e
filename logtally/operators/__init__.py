"""DataFrame-to-DataFrame transforms: parsing, counting, ranking, quality summaries and approximate top-N."""
