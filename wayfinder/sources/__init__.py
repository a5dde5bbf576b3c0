"""Reading and writing the layers: raw tables, landing CSV, silver, gold."""
