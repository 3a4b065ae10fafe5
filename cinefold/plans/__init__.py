"""Business rules for the film catalog and the transformations that apply them. No tables are written here."""
