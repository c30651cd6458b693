"""File, catalog and database sources, and readers for the warehouse and ledgers they contain."""
