"""Column expressions: parsing of text-typed lookups, local dates, categories."""
