"""Column expressions. All use Spark built-in functions, so none needs a Python worker."""
