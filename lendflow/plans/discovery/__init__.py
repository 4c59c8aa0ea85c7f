"""Jobs that infer relationships across records: duplicates, households and shared interests."""
