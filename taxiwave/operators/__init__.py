"""Generic DataFrame -> DataFrame building blocks."""
