"""DataFrame -> DataFrame operators: tokenizing, counting, merging and indexing."""
