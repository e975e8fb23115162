"""DataFrame operators that work on any number of series or groups at once."""
