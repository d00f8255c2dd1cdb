"""Column expressions and business constants shared by all operators."""
