"""DataFrame operators that stay correct and parallel under heavy key skew."""
