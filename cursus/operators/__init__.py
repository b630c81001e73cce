"""Generic DataFrame transformations, independent of the education domain."""
