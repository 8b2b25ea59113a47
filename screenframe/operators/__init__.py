"""DataFrame operators over the cell-row matrix and its gene and label tables."""
