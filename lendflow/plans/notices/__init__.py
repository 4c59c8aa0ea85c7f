"""Messages to patrons: pickup, overdue and renewal notices, and hold confirmations."""
