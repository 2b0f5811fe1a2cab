"""Generic DataFrame operators that take column names as arguments and assume no specific table."""
