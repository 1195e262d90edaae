"""Column expressions. All use Spark built-in functions and return null instead of failing on malformed input."""
