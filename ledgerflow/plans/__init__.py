"""Analytics and data-quality jobs: DataFrame in, DataFrame out, no actions.

Each module also holds DuckDB SQL constants that state the same results independently;
the test suite runs both and compares them.
"""
