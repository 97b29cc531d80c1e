"""Generic DataFrame operators, parameterized by column name and free of turbine-specific logic."""
