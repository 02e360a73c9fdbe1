"""DataFrame operators. Keys, labels and columns are always passed as arguments."""
