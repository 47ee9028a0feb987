"""Reports on sales, merchants, staff, customers and products."""
