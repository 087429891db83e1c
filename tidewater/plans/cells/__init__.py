"""Wide-column cell tables: imports under declared families, duplicate-free re-imports, backups and restores."""
