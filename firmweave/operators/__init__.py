"""Feed-agnostic DataFrame operators, parameterized by columns and keys."""
