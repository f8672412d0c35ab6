"""Sales business logic as DataFrame transformations, independent of file paths."""
