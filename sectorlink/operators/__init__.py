"""Generic DataFrame operators, parameterized by column names, levels and rules."""
