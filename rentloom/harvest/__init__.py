"""Extract listing records from saved result pages and listing pages."""
