"""Migration of hospital records between two schemas: table definitions, business rules and recipes."""
