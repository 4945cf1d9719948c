"""Reading the raw clinic tables, publishing SQL views and writing extracts."""
