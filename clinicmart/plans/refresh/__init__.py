"""Jobs that rebuild or update stored datasets."""
