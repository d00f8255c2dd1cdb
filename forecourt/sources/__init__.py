"""Reading and writing the tables and landing files the jobs exchange."""
