"""Generic DataFrame operators that are independent of places and feeds, and robust to key skew."""
