"""Column expressions shared by the operators: parsing, bands and text formatting."""
