"""File exports for partners."""
