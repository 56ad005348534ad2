"""Keys, integrity checks, joins and table layouts."""
