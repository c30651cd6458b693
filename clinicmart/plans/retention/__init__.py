"""Jobs that analyze customer retention, lapses and their revenue impact."""
