"""Read-only queries and the DataFrame transformations they share with loads and streams."""
