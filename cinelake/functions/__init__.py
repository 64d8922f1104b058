"""Column expressions for JSON type coercion, text cleaning and gold column calculations."""
