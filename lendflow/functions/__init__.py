"""Column expressions for dates, text, identifiers, links and XML."""
