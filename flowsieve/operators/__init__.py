"""Table operators that take DataFrames and return DataFrames or small fitted values."""
