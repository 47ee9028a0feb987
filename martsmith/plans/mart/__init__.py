"""The star schema: six dimensions, the transaction fact table, and the refresh that builds them."""
