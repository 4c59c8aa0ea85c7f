"""The library's data model: how records, fields, holds and categories relate to each other."""
