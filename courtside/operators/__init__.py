"""Generic table operators, parameterised by column names."""
