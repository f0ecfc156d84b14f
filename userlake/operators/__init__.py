"""General-purpose DataFrame operators that keep work distributed under heavy key skew."""
